"""Read the source views from the billing database over JDBC, in parallel ranges.

Each staged table comes from one database view (and, for the two
directories, from the lookup functions the reports call).  Every read is
split into ``num_partitions`` ranges of the table's id column, so the
executors fetch in parallel; the bounds come from one small MIN/MAX query.
The result goes through the same staging as the Parquet extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termwatch.schemas import SCHEMAS
from termwatch.sources.staging import Tables, stage

# Source view and source column of every staged column, as the billing
# database names them (view, {our column: source column}).  The reports never
# read a subscription's own id or its change time; the source names given for
# those two (N_SUBSCRIPTION_ID, D_LAST) are assumed and may need adjusting.
SOURCE_VIEWS = {
    "subscribers": ("SI_V_USERS", {
        "subject_id": "N_SUBJECT_ID", "legal_name": "VC_BASE_SUBJECT_NAME", "code": "VC_CODE"}),
    "contract_docs": ("SD_V_DOCUMENTS", {
        "doc_id": "N_DOC_ID", "parent_doc_id": "N_PARENT_DOC_ID", "code": "VC_CODE", "remark": "VC_REM",
        "end_ts": "D_END", "state_id": "N_DOC_STATE_ID"}),
    "doc_parties": ("SI_V_DOC_SUBJECTS", {"doc_id": "N_DOC_ID", "subject_id": "N_SUBJECT_ID"}),
    "doc_values": ("SD_V_DOC_VALUES", {
        "doc_id": "N_DOC_ID", "type_code": "VC_DOC_VALUE_TYPE_CODE", "date_value": "D_VALUE"}),
    "subscriptions": ("SI_V_SUBSCRIPTIONS", {
        "subscription_id": "N_SUBSCRIPTION_ID", "customer_id": "N_CUSTOMER_ID", "object_id": "N_OBJECT_ID",
        "doc_id": "N_DOC_ID", "parent_subscription_id": "N_PAR_SUBSCRIPTION_ID", "end_ts": "D_END",
        "object_label": "VC_OBJECT", "service": "VC_SERVICE", "changed_ts": "D_LAST"}),
    "object_owners": ("SI_V_OBJ_SUBJECTS", {"subject_id": "N_SUBJECT_ID", "object_id": "N_OBJECT_ID"}),
    "object_addresses": ("SI_V_OBJ_ADDRESSES", {
        "object_id": "N_OBJECT_ID", "addr_type_id": "N_ADDR_TYPE_ID", "is_main": "C_FL_MAIN", "end_ts": "D_END"}),
    "object_values": ("SI_V_OBJ_VALUES", {
        "object_id": "N_OBJECT_ID", "value_type_id": "N_GOOD_VALUE_TYPE_ID", "date_value": "D_VALUE",
        "visual_value": "VC_VISUAL_VALUE"}),
    "subject_groups": ("SI_V_SUBJ_GROUPS", {"group_id": "N_SUBJECT_ID", "name": "VC_NAME"}),
    "group_members": ("SI_V_SUBJECT_BIND_GROUPS", {"subject_id": "N_SUBJECT_ID", "group_id": "N_SUBJ_GROUP_ID"}),
}

# The directories are the lookup functions' answers, one row per id.
LOOKUP_QUERIES = {
    "subject_directory": (
        "SELECT N_SUBJECT_ID AS subject_id, SI_SUBJECTS_PKG_S.GET_VC_CODE(N_SUBJECT_ID) AS code, "
        "SI_SUBJECTS_PKG_S.GET_VC_NAME(N_SUBJECT_ID) AS name FROM SI_V_SUBJ_GROUPS"
    ),
    "object_directory": (
        "SELECT N_OBJECT_ID AS object_id, SI_OBJECTS_PKG_S.GET_NAME_BY_ID(N_OBJECT_ID) AS name "
        "FROM (SELECT DISTINCT N_OBJECT_ID FROM SI_V_OBJ_SUBJECTS)"
    ),
}


def source_query(table: str) -> str:
    """The SELECT that yields ``table`` with our column names."""
    if table in LOOKUP_QUERIES:
        return LOOKUP_QUERIES[table]
    view, columns = SOURCE_VIEWS[table]
    select = ", ".join(f"{source} AS {name}" for name, source in columns.items())
    return f"SELECT {select} FROM {view}"


def range_column(table: str) -> str:
    return SCHEMAS[table].fields[0].name


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    num_partitions: int = 64,
    fetch_size: int = 10_000,
) -> DataFrame:
    """One staged table, fetched in ``num_partitions`` parallel id ranges."""
    subquery = f"({source_query(table)}) src"
    key = range_column(table)
    props = {"fetchsize": str(fetch_size), **properties}
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {subquery}) b", properties=props)
    lo, hi = bounds.first()
    if lo is None:
        df = spark.read.jdbc(url, subquery, properties=props)
    else:
        df = spark.read.jdbc(
            url, subquery, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
            numPartitions=num_partitions, properties=props,
        )
    return stage(df, SCHEMAS[table], table)


def read_tables(
    spark: SparkSession, url: str, properties: dict[str, str], num_partitions: int = 64
) -> Tables:
    frames = {name: read_table(spark, url, name, properties, num_partitions) for name in SCHEMAS}
    return Tables(spark=spark, frames=frames)


def extract_to_parquet(
    spark: SparkSession, url: str, properties: dict[str, str], out_dir: str, num_partitions: int = 64
) -> None:
    """Copy every source view into ``<out_dir>/<table>.parquet`` for later runs.

    ``out_dir`` must not hold those extracts yet; nothing is overwritten.
    """
    tables = read_tables(spark, url, properties, num_partitions)
    for name, df in tables.frames.items():
        df.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/{name}.parquet")
