"""Candidate pruning, without pairwise comparison, for LSH buckets skewed by shared boilerplate.

A licence or template hashes a fixed fraction of the documents containing it to one bucket per band,
and comparing them pairwise would take quadratic time. A *private* shingle, one that occurs in only
one component, adds to the union but never to the intersection of a cross-component pair. Counting
private shingles takes linear time and gives an upper bound on each remaining Jaccard similarity.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from caseledger.llm.batches import parent_indices, slice_batches
from caseledger.llm.similarity_tiles import Similarity
from caseledger.operators import skew
from caseledger.workspace import materialize


def find_link_candidates(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return members that could match another component in their bucket, with no false negatives.

    ``members`` lists every member of the buckets to prune, with ``key``, ``band``, ``bucket``,
    ``component`` and ``n_shingles``; ``texts`` holds each key's ``text``. The result has the first
    three columns plus the bucket's ``size`` and ``hub``: the member with the fewest private
    shingles, which matches the most other members through the shared boilerplate.
    """
    shingle_counts = members.join(
        materialize(_count_shared_shingles(members, texts, similarity), "shared"), "key"
    )
    private_count = (col("n_shingles") - col("shared")).alias("private")
    bucket_stats = shingle_counts.groupBy("bucket").agg(
        count("*").alias("size"), F.min(struct(private_count, "key")).alias("hub")
    )
    min_union_size = col("n_shingles") + col("hub.private")
    return (
        skew.adaptive_lookup(shingle_counts, bucket_stats, ["bucket"], spread_by="key")
        .filter(100 * col("shared") >= similarity.percent * min_union_size)
        .select("key", "band", "bucket", "size", col("hub.key").alias("hub"))
    )


def _count_shared_shingles(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Count each key's shingles ``shared`` with other components, omitting keys with none."""
    shingles = texts.join(
        members.select("key", "component").distinct(), "key"
    ).mapInArrow(
        partial(_explode_shingles, similarity), "key long, component long, shingle long"
    )
    is_shared = (F.min("component") != F.max("component")).alias("is_shared")
    shared = (
        shingles.groupBy("shingle").agg(is_shared).filter("is_shared").select("shingle")
    )
    matched = skew.adaptive_lookup(shingles, shared, ["shingle"], spread_by="key")
    return matched.groupBy("key").agg(count("*").alias("shared"))


def _explode_shingles(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingle_sets = similarity.shingle_sets(batch["text"])
        rows = batch.select(["key", "component"]).take(
            parent_indices([len(s) for s in shingle_sets])
        )
        yield rows.append_column(
            "shingle", pa.array(np.concatenate(shingle_sets).view(np.int64))
        )
