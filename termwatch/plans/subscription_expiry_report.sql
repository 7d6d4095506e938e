-- Top-level subscriptions that end on the day :day_shift days after :as_of.
-- subscriber_tags holds the notification groups and addresses of each subscriber.
WITH ending AS (
  SELECT customer_id, doc_id, object_label AS equipment, service, end_ts
  FROM subscriptions
  WHERE parent_subscription_id IS NULL
    AND end_ts > CAST(:as_of AS TIMESTAMP_NTZ)
    AND CAST(end_ts + INTERVAL 1 SECOND AS DATE) = DATE_ADD(CAST(:as_of AS DATE), :day_shift)
)
SELECT customer.legal_name,
       customer.code AS subscriber_code,
       document.code AS contract_code,
       document.remark AS legal_contract,
       equipment,
       service,
       ending.end_ts,
       group_names,
       emails
FROM ending
INNER JOIN subscribers AS customer ON customer.subject_id = ending.customer_id
INNER JOIN contract_docs AS document ON document.doc_id = ending.doc_id
LEFT JOIN subscriber_tags AS tags ON tags.subject_id = ending.customer_id
