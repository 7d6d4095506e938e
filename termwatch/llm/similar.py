"""Jaccard join of word-shingle sets through a token-group matrix.

Documents with equal sets are one node.  Nodes that agree in a band of
min-hashes are similar with high probability; each is compared with the one
it meets most often, and the links found make groups of similar documents.
The matrix holds, for each group, the union of its members' rare tokens.  It
bounds how many tokens a document can share with any member, so that only
groups that may hold a partner are opened and compared exactly.

Every link is checked on the whole sets.  Two nodes at the threshold of 0.75
meet in no band with a probability of 3e-8, more similar ones with less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termwatch.llm.components import connected_components
from termwatch.llm.shingles import mixed, shingle_set
from termwatch.llm.tables import stored

#: Two sets are linked if 100 times their common shingles are at least this many times all of both.
PERCENT = 75
BANDS, BAND_HASHES = 64, 5
_SEEDS = mixed(np.arange(1, BANDS * BAND_HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def band_keys(tokens: np.ndarray) -> np.ndarray:
    """One key for each band; sets of similarity j agree in a key with probability j^5."""
    least = np.full(len(_SEEDS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for first in range(0, len(tokens), 1024):
        part = tokens[first : first + 1024]
        values = part[None, :] * _SEEDS[:, None]
        values ^= values >> np.uint64(32)
        values *= np.uint64(0x9E3779B97F4A7C15)
        np.minimum(least, values.min(axis=1), out=least)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, BAND_HASHES).T:
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _signatures(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for doc, text in zip(frame["doc_id"], frame["text"]):
            tokens = shingle_set(text)
            if len(tokens):
                rows.append((doc, xxhash.xxh3_128_digest(tokens.tobytes()), len(tokens), band_keys(tokens)))
            else:
                rows.append((doc, None, 0, None))
        yield pd.DataFrame(rows, columns=["doc_id", "node", "n_shingles", "bands"])


@F.pandas_udf(T.ArrayType(T.LongType()))
def _tokens(text: pd.Series) -> pd.Series:
    return pd.Series([shingle_set(t).view(np.int64) for t in text], dtype=object)


def _shingle_sets(nodes: DataFrame, docs: DataFrame, signed: DataFrame) -> DataFrame:
    """``node`` and its ``tokens``, read again from one document of each node."""
    chosen = nodes.join(signed, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").select("node", _tokens("text").alias("tokens"))
    return stored(texts.dropDuplicates(["node"]), "shingle-sets")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of nodes (``a``, ``b``) whose sets are similar enough, checked on all their shingles."""
    both = pairs.join(sets.toDF("a", "tokens_a"), "a").join(sets.toDF("b", "tokens_b"), "b")
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    either = F.size("tokens_a") + F.size("tokens_b") - common
    return both.where(common * 100 >= either * PERCENT).select("a", "b").checkpoint()


def _rare_tokens(sets: DataFrame) -> DataFrame:
    """The tokens at which a node can first meet a similar one, if all sets are ordered from rare to common.

    ``rest`` counts the node's tokens from this one on.  Two sets have no more
    in common than the smaller rest at the first token that both hold.
    """
    tokens = sets.select("node", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1").checkpoint()
    from_common = Window.partitionBy("node").orderBy(F.desc("holders"), F.desc("token"))
    ordered = tokens.join(shared, "token").withColumn("rest", F.row_number().over(from_common))
    return ordered.where(F.col("rest") * 100 >= F.col("n") * PERCENT).select("token", "node", "n", "rest").checkpoint()


def _can_link(common: Column, n_a: Column, n_b: Column) -> Column:
    """Whether sets of these sizes are similar enough with so many tokens in common."""
    return common * (100 + PERCENT) >= (n_a + n_b) * PERCENT


def _with_token_holders(rare: DataFrame) -> DataFrame:
    """Pairs of each node and two holders of each of its rare tokens, a central one and a random one.

    The central one has the smallest share of tokens rarer than this: a
    passage on its own among texts that quote it, an original among its edits.
    There are no more than two pairs for each row, however many nodes share a token.
    """
    other = F.struct("n", "node")
    central = F.max_by(other, F.struct(F.col("rest") / F.col("n"), "node"))
    drawn = F.min_by(other, F.xxhash64("token", "node"))
    holders = rare.groupBy("token").agg(F.array(central, drawn).alias("holders")).checkpoint()
    met = rare.join(holders, "token").select("node", "n", "rest", F.explode("holders").alias("other"))
    fits = (F.col("node") != F.col("other.node")) & _can_link(F.col("rest"), F.col("n"), F.col("other.n"))
    return met.where(fits).select(F.greatest("node", "other.node").alias("a"), F.least("node", "other.node").alias("b")).distinct()


def _with_open_groups(rare: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of each node and the members of other groups that may be similar to it.

    A row of the matrix is a token of a group's union, with the size of the
    smallest member that holds it.  A node shares at most its rest at that
    token with the group; groups where this is too little are not opened.
    """
    placed = rare.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    met = placed.groupBy("token").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x <> y").select("token")
    placed = placed.join(met.checkpoint(), "token").checkpoint()
    # The smaller set of a pair meets the larger one at a token that is rare in both, and rarer still in the smaller.
    offered = placed.where(_can_link(F.col("rest"), F.col("n"), F.col("n")))
    matrix = offered.groupBy("token", "group").agg(F.min("n").alias("least")).checkpoint()
    asked = placed.toDF("token", "a", "n_a", "rest_a", "group_a")
    fits = (F.col("group_a") != F.col("group")) & (F.col("least") <= F.col("n_a"))
    qualifying = asked.join(matrix, "token").where(fits & _can_link(F.col("rest_a"), F.col("n_a"), F.col("least")))
    opened = qualifying.join(offered.toDF("token", "b", "n_b", "rest_b", "group"), ["token", "group"])
    similar = (F.col("n_b") <= F.col("n_a")) & _can_link(F.least("rest_a", "rest_b"), F.col("n_a"), F.col("n_b"))
    return opened.where(similar).select("a", "b").distinct()


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each row of ``docs`` (``doc_id`` a number, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's
    own included.  A text that is NULL or has no words is linked with nothing.
    Rows without a ``doc_id`` are linked like others, but never name a
    component that has another id.  Ids must not stand for different texts.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(
        docs.select("doc_id", "text").mapInPandas(
            _signatures, f"doc_id {id_type}, node binary, n_shingles bigint, bands array<bigint>"
        ),
        "signatures",
    )
    nodes = signed.where("node is not null").groupBy("node").agg(F.first("bands").alias("bands"))
    banded = nodes.select("node", F.explode("bands").alias("band"))
    # Bands that a single node has are gone before anything is joined.
    shared = banded.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last")
    met = stored(banded.join(shared.select("band", "first"), "band"), "shared-bands")
    often = met.where("node <> first").groupBy("node", "first").count()
    nearest = often.groupBy("node").agg(F.max(F.struct("count", "first"))["first"].alias("b"))
    pairs = nearest.select(F.col("node").alias("a"), "b").checkpoint()
    sets = _shingle_sets(met.select("node").distinct(), docs, signed)
    links = _linked(pairs, sets)
    groups = connected_components(links)

    # Only nodes of bands where two groups still meet can add links between groups.
    grouped = met.join(groups, "node", "left").select("band", "node", F.coalesce("component", "node").alias("group")).checkpoint()
    open_bands = grouped.groupBy("band").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x <> y").select("band")
    left = grouped.join(open_bands, "band").select("node").distinct()
    rare = _rare_tokens(sets.join(left, "node", "left_semi"))

    # A few partners for each node join most groups before any group is opened.
    links = links.unionByName(_linked(_with_token_holders(rare), sets))
    opened = _with_open_groups(rare, connected_components(links))
    components = connected_components(links.unionByName(_linked(opened, sets)))

    placed = signed.join(components, "node", "left").select("doc_id", "node", "n_shingles", F.coalesce("component", "node").alias("component"))
    smallest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return placed.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")
    )
