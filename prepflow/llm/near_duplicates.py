"""Near-duplicate documents: an exact Jaccard join found through a MinHash LSH forest.

Two different texts are linked if their sets of five-word shingles have a
Jaccard similarity of at least ``threshold``. Each text gets ``TREES`` short
MinHash signatures; each tree is a sorted prefix trie of one of them. Matching
starts with whole signatures and shortens the prefix until a pair at the
threshold shares a trie node in some tree with the wanted probability. Texts
below one node are then compared exactly, by their shingles.

Equal texts are one text from the start, so a copy that fills the table costs
one row. A node that holds many texts is cut into blocks, and each pair of
blocks is a task's group of bounded size. Groups return one row per text, not
one per pair.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepflow.llm.shingles import mix, shingle_hashes
from prepflow.llm.storage import stored

THRESHOLD = 0.8
TREES = 10
SIGNATURE = 8
RECALL = 0.999

# Texts of one trie node that meet in one group, and rows packed into a group.
BLOCK = 512
GROUP_ROWS = 500

_COLUMNS = 2_048


def prefix_length(threshold: float = THRESHOLD, trees: int = TREES, recall: float = RECALL) -> int:
    """Longest prefix that a pair at the threshold shares in some tree with probability ``recall``."""
    length = SIGNATURE
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return length


def node_keys(text: str | None, length: int, trees: int = TREES) -> list[int] | None:
    """The trie node of a text in every tree; None for a text without words."""
    shingles = shingle_hashes(text)
    if not len(shingles):
        return None
    factors = mix(np.arange(1, trees * length + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(trees * length, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 10_000):
        least = np.minimum(least, (shingles[at: at + 10_000, None] * factors).min(axis=0))
    key = mix(np.arange(1, trees + 1, dtype=np.uint64))
    for value in least.reshape(trees, length).T:
        key = mix(key ^ value) + value
    return key.view(np.int64).tolist()


def similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Symmetric matrix: which of the shingle sets are as similar as ``threshold``."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    place = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    for first in range(0, int(shared.sum()), _COLUMNS):
        low, high = np.searchsorted(column, (first, first + _COLUMNS))
        part = np.zeros((n, _COLUMNS), np.float32)
        part[owner[low:high], column[low:high] - first] = 1
        common += part @ part.T
    out = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    np.fill_diagonal(out, False)
    return out


def _compare(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Verify the cells of one group; rows are the texts of each cell."""
    sets: dict[int, np.ndarray] = {}
    found = []
    for (node, low, high), at in rows.groupby(["node", "low", "high"], sort=False).indices.items():
        cell = rows.iloc[at].drop_duplicates("doc")
        if len(cell) < 2:
            continue
        docs, block = cell["doc"].to_numpy(), cell["block"].to_numpy()
        for doc, text in zip(docs, cell["text"]):
            if doc not in sets:
                sets[doc] = shingle_hashes(text)
        linked = similar([sets[d] for d in docs], threshold)
        if low != high:
            linked &= block[:, None] != block[None, :]
        if not linked.any():
            continue
        # A pair that also meets in a lower node is counted there.
        counted, earlier = linked.copy(), {}
        for i, nodes in enumerate(cell["nodes"]):
            for other in nodes:
                if other < node:
                    earlier.setdefault(other, []).append(i)
        for both in earlier.values():
            if len(both) > 1:
                counted[np.ix_(both, both)] = False
        group = docs.copy()
        while True:
            least = np.minimum(group, np.where(linked, group[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (least == group).all():
                break
            group = least
        own = linked.any(axis=1)
        found.append(pd.DataFrame({"doc": docs[own], "root": group[own], "links": counted.sum(axis=1)[own]}))
    return pd.concat(found) if found else pd.DataFrame({"doc": [], "root": [], "links": []}, dtype="int64")


def connected(edges: DataFrame) -> DataFrame:
    """Smallest member of each connected component: ``doc, root`` for all but the roots.

    ``edges`` has two integer columns, ``doc`` and ``root``. Alternating star
    steps hang every node on its smallest neighbour, until nothing changes;
    each round is a few joins and ends in a stored table.
    """
    edges = stored(edges.where("doc != root").select(F.greatest("doc", "root").alias("doc"),
                                                     F.least("doc", "root").alias("root")).distinct(), "links")
    before = None
    while True:
        sign = edges.agg(F.count("*"), F.sum(F.xxhash64("doc", "root") % 1_000_003)).first()
        if sign == before or not sign[0]:
            return edges
        before = sign
        both = edges.union(edges.select(F.col("root").alias("doc"), F.col("doc").alias("root")))
        least = both.groupBy("doc").agg(F.least(F.min("root"), F.first("doc")).alias("least"))
        large = (both.where("root > doc").join(least, "doc").where("root != least")
                 .select(F.col("root").alias("doc"), F.col("least").alias("root")).distinct())
        least = large.groupBy("doc").agg(F.min("root").alias("least"))
        edges = stored(large.join(least, "doc").select(
            F.explode(F.array(F.struct("doc", F.col("least").alias("root")),
                              F.struct(F.col("root").alias("doc"), F.col("least").alias("root")))).alias("x"))
            .select("x.*").where("doc != root").distinct(), "links")


def _text_classes(named: DataFrame, threshold: float) -> DataFrame:
    """``digest, first, class_id, links, kept`` of each text in ``named`` (``doc, text, digest``, none null).

    ``first`` is the smallest id with the text, ``class_id`` the smallest in its class;
    ``kept`` is true for one text of each class, one that has this id.
    """
    length = prefix_length(threshold)

    @F.pandas_udf("array<bigint>")
    def nodes_of(texts: pd.Series) -> pd.Series:
        return pd.Series([node_keys(t, length) for t in texts], dtype=object)

    # From here on ``doc`` is a number for the text, as different texts may share an id.
    texts = stored(named.select("digest", "doc", nodes_of("text").alias("nodes"))
                   .groupBy("digest").agg(F.min_by("nodes", "doc").alias("nodes"), F.min("doc").alias("first"))
                   .withColumn("doc", F.xxhash64("digest")), "texts")

    # Trie nodes of several texts. Nodes with the same texts say the same: one stays.
    places = texts.select("doc", F.explode("nodes").alias("node"))
    several = (places.groupBy("node").agg(F.count("*").alias("n"), F.sum(F.xxhash64("doc") % (1 << 40)).alias("who"))
               .where("n > 1").groupBy("n", "who").agg(F.min("node").alias("node")))
    members = stored(places.join(several.select("node", "n"), "node").groupBy("doc").agg(
        F.collect_list(F.struct("node", "n")).alias("places")), "members")
    rows = members.agg(F.sum(F.expr("aggregate(places, 0L, (s, p) -> s + ceil(p.n / %d))" % BLOCK))).first()[0] or 0
    groups = max(1, math.ceil(rows / GROUP_ROWS))

    content = named.select(F.col("doc").alias("first"), "digest", "text")
    cells = (members.join(texts.select("doc", "digest", "first"), "doc").join(content, ["first", "digest"])
             .withColumn("nodes", F.col("places.node")).withColumn("place", F.explode("places"))
             .select("doc", "text", "nodes", "place.node", F.ceil(F.col("place.n") / BLOCK).alias("blocks"))
             .withColumn("block", F.pmod(F.xxhash64("doc"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("doc", "text", "nodes", "node", "block", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high"))
             .withColumn("cell", F.pmod(F.xxhash64("node", "low", "high"), F.lit(groups))))
    linked = stored(cells.groupBy("cell").applyInPandas(lambda rows: _compare(rows, threshold),
                                                        "doc long, root long, links long"), "verified")
    rooted = (texts.select("digest", "first", "doc").join(connected(linked.select("doc", "root")), "doc", "left")
              .join(linked.groupBy("doc").agg(F.sum("links").alias("links")), "doc", "left"))
    # Only texts with links are in a class of several.
    heads = (rooted.where("links is not null").groupBy(F.coalesce("root", "doc").alias("root"))
             .agg(F.min(F.struct("first", "digest")).alias("head")))
    headed = rooted.withColumn("root", F.coalesce("root", "doc")).join(heads, "root", "left")
    return headed.select("digest", "first", F.coalesce("head.first", "first").alias("class_id"),
                         F.coalesce("links", F.lit(0)).alias("links"),
                         F.coalesce(F.col("head.digest") == F.col("digest"), F.lit(True)).alias("kept"))


def _named(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc, text, digest`` of the rows with an id and a text."""
    return (documents.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
            .where("doc is not null and text is not null").withColumn("digest", F.md5("text")))


def duplicate_classes(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: its id, ``class_id`` and ``links``.

    ``class_id`` is the smallest id among the documents that a chain of links
    or equal texts joins; ``links`` counts the other texts that this one is
    linked to (copies of a text count once). Ids are integers. Documents with
    a null text, or a null id, are in no class of several and have no links;
    texts without words are linked only to equal ones. Different texts under one
    id are judged apart.
    """
    classes = _text_classes(_named(documents, id_col, text_col), threshold).select("digest", "class_id", "links")
    docs = documents.select(F.col(id_col).cast("long").alias("doc"), F.md5(text_col).alias("digest"))
    return (docs.withColumn("digest", F.when(F.col("doc").isNotNull(), F.col("digest"))).join(classes, "digest", "left")
            .select(F.col("doc").alias(id_col), F.coalesce("class_id", "doc").alias("class_id"),
                    F.coalesce("links", F.lit(0)).alias("links")))


def one_of_each(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` with one row of each class: one with the smallest id.

    Columns and the remaining rows stay as they are. Of rows that repeat an id and its
    text, one stays, whatever their other columns hold. Rows without an id or a text
    all stay.
    """
    named = _named(documents, id_col, text_col)
    classes = _text_classes(named, threshold)
    rows = stored(named.groupBy("doc", "digest").agg(F.count(F.lit(1)).alias("rows")).join(classes, "digest")
                  .select(F.col("doc").alias("_doc"), F.col("digest").alias("_digest"), "rows",
                          (F.col("kept") & (F.col("doc") == F.col("first"))).alias("stays")).where("rows > 1 or not stays"), "spare")
    row = lambda df, marks: (df[id_col].cast("long") == marks["_doc"]) & (F.md5(df[text_col]) == marks["_digest"])
    left = documents.join(rows, row(documents, rows), "left_anti")
    repeated = rows.where("stays").select("_doc", "_digest")
    if repeated.isEmpty():
        return left
    again = documents.join(repeated, row(documents, repeated)).dropDuplicates(["_doc", "_digest"])
    return left.union(again.select(*[documents[c] for c in documents.columns]))
