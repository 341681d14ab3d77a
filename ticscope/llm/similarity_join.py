"""Self-join a corpus on the Jaccard similarity of word shingles and drop near duplicates.

Identical texts are deduplicated first. The chosen-path search then groups candidates, and each link
is verified against the exact similarity of the full shingle sets. Pairs within a group are never
materialized, so a million near duplicates produce only a million rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.llm.chosen_path import ChosenPathConfig, find_candidate_edges
from ticscope.llm.corpus import (
    MAX_BROADCAST_KEYS,
    read_corpus_table,
    row_key,
    select_documents,
    sanitized_text,
)
from ticscope.llm.exact_links import CandidateGroups
from ticscope.llm.shingles import SKETCH_CHUNK_BYTES, sketch_texts
from ticscope.llm.tasks import make_text_udf
from ticscope.operators.graphs import connected_components
from ticscope.operators.relational import broadcast_if_small, join_aggregated
from ticscope.session import materialize

SHINGLE_WORDS = 5
DEFAULT_SEARCH = ChosenPathConfig()


def _cluster_near_duplicates(
    docs: DataFrame, shingle_size: int, search: ChosenPathConfig
) -> DataFrame:
    """Return each row's key (``document``), the minimum key in its cluster (``leader``), and ``n_links``."""
    keyed = docs.where(F.col("doc_id").isNotNull()).select(
        row_key().alias("document"), sanitized_text().alias("text")
    )
    sketch = make_text_udf(
        docs.sparkSession,
        partial(sketch_texts, size=shingle_size),
        "binary",
        SKETCH_CHUNK_BYTES,
    )
    rows = materialize(
        keyed.select(
            "document",
            F.unhex(F.md5("text")).alias("digest"),
            sketch("text").alias("sketch"),
        )
    )
    # Checkpoint so that the generated node ids are stable before they are referenced.
    nodes = materialize(
        rows.where(F.length("sketch") > 0)
        .groupBy("digest")
        .agg(
            F.min("document").alias("document"),
            F.count("*").alias("copies"),
            F.first("sketch").alias("sketch"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )

    edges = materialize(find_candidate_edges(nodes, search).distinct())
    endpoints = nodes.drop("sketch").join(
        edges.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node"
    )
    candidates = materialize(connected_components(endpoints, edges))
    candidate_lookup = broadcast_if_small(
        candidates.drop("digest"), MAX_BROADCAST_KEYS // 2
    )
    members = materialize(
        keyed.join(candidate_lookup, "document")
        .drop("document")
        .dropDuplicates(["node"])
    )
    groups = CandidateGroups(
        members.withColumnRenamed("component", "group"), shingle_size, search.threshold
    )
    links = materialize(groups.links())

    linked_nodes = candidates.drop("component").join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node"
    )
    clusters = materialize(
        connected_components(linked_nodes, links.selectExpr("node AS a", "root AS b"))
    )
    canonical_keys = clusters.groupBy("component").agg(
        F.min("document").alias("leader")
    )
    near_duplicates = join_aggregated(clusters, canonical_keys, ["component"]).select(
        "digest", "leader", "links"
    )
    clusters_by_digest = nodes.join(near_duplicates, "digest", "left").select(
        "digest",
        F.coalesce("leader", "document").alias("leader"),
        (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
    )
    return join_aggregated(
        rows, clusters_by_digest.where("n_links > 0"), ["digest"], "left"
    ).select(
        "document",
        F.coalesce("leader", "document").alias("leader"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def jaccard_join(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    search: ChosenPathConfig = DEFAULT_SEARCH,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for each row with a non-null id. Other columns are ignored.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_size`` words forms one shingle. Two rows are linked if their similarity is at least
    ``search.threshold``, which includes duplicate rows. ``n_links`` is the number of other rows a row
    is linked to, and ``class_id`` is the minimum id in its connected component. Texts that are null
    or contain no words have no links.
    """
    clustered = _cluster_near_duplicates(docs, shingle_size, search)
    return clustered.select(
        "document.doc_id", F.col("leader.doc_id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    search: ChosenPathConfig = DEFAULT_SEARCH,
) -> DataFrame:
    """Keep the row with the minimum id in each ``jaccard_join`` cluster, with its columns unchanged.

    Among rows with the same id and text, an arbitrary one is kept. All rows with a null id are kept.
    """
    clustered = _cluster_near_duplicates(docs, shingle_size, search)
    key_counts = clustered.groupBy(
        "document", (F.col("document") == F.col("leader")).alias("leads")
    ).count()
    duplicate_keys = materialize(key_counts.where("NOT leads OR count > 1"))
    canonical_copies = select_documents(
        docs, duplicate_keys.where("leads").select("document"), "left_semi"
    )
    retained_docs = select_documents(
        docs, duplicate_keys.select("document"), "left_anti"
    )
    return retained_docs.union(canonical_copies.dropDuplicates(["doc_id", "text"]))


def run_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, using five-word shingles and a 0.8 threshold."""
    return jaccard_join(read_corpus_table(spark, data_dir))
