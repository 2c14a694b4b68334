"""Exact deduplication of new batches against immutable snapshots.

Duplicates are first grouped within the batch. The digests of its distinct texts are then probed
against each snapshot's binary fuse filters. Only the candidates that pass are joined to the
snapshot's index, and each match is verified by comparing the texts byte for byte. The batch's new
texts become the next snapshot.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    unhex,
    when,
    xxhash64,
)

from lobbycard.llm.frames import (
    select_id_and_text,
    filter_kept_rows,
    row_key,
    materialize_result,
    stash_without_broadcast,
)
from lobbycard.llm.fuse_filter import FuseFilter
from lobbycard.operators.joins import lookup_join
from lobbycard.operators.measured import WriteResult, stash
from lobbycard.operators.rows import union_by_name

Digest = Callable[[Column], Column]
# Target number of digests per task when building or probing a filter.
DIGESTS_PER_BUCKET = 100_000


def sha256(text: Column) -> Column:
    """Compute the default digest. A weaker hash adds byte comparisons but gives the same result."""
    return unhex(sha2(text, 256))


@dataclass(frozen=True)
class Snapshot:
    """An immutable set of documents, indexed for deduplicating later batches.

    ``index`` (digest, row_key) references one document for each text first seen in this snapshot.
    ``filters`` holds one fuse filter per non-empty digest bucket; ``buckets`` is the bucket count.
    """

    documents: DataFrame
    index: DataFrame
    filters: DataFrame
    buckets: int

    def save(self, path: str) -> None:
        """Write the index and filters to a new directory. The documents are not copied."""
        self.index.write.parquet(f"{path}/index")
        self.filters.withColumn("buckets", lit(self.buckets)).write.parquet(
            f"{path}/filters"
        )

    @classmethod
    def load(cls, documents: DataFrame, path: str) -> "Snapshot":
        """Load a snapshot written by ``save``, given the same documents."""
        read_parquet = documents.sparkSession.read.parquet
        filters_df = read_parquet(f"{path}/filters")
        num_buckets = filters_df.agg(F.max("buckets")).first()[0] or 1
        return cls(
            documents,
            read_parquet(f"{path}/index"),
            filters_df.drop("buckets"),
            num_buckets,
        )


def _compute_digests(docs: DataFrame, digest_fn: Digest) -> DataFrame:
    return select_id_and_text(docs).select(
        row_key(), digest_fn(col("text")).alias("digest"), "text"
    )


def _assign_buckets(digests_df: DataFrame, num_buckets: int) -> DataFrame:
    keyed_df = digests_df.withColumn("key", xxhash64("digest"))
    return keyed_df.withColumn("bucket", pmod("key", lit(num_buckets)))


def _keys(table: pa.Table) -> np.ndarray:
    return table["key"].to_numpy().view(np.uint64)


def _build_filter(bucket: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.build(_keys(bucket))
    row = {
        "bucket": bucket["bucket"][0].as_py(),
        **vars(fuse_filter),
        "slots": fuse_filter.slots.tobytes(),
    }
    return pa.Table.from_pylist([row])


def build_snapshot(
    batch_df: DataFrame,
    results_df: DataFrame,
    digests_per_bucket: int = DIGESTS_PER_BUCKET,
) -> Snapshot:
    """Build a snapshot of the texts that ``find_batch_duplicates`` marked as new in a batch."""
    index = stash(
        results_df.filter("is_new").selectExpr("digest", "keeper AS row_key").distinct()
    )
    num_buckets = max(math.ceil(index.rows / digests_per_bucket), 1)
    grouped = (
        _assign_buckets(index.frame, num_buckets)
        .select("bucket", "key")
        .groupBy("bucket")
    )
    schema = "bucket long, seed long, segment_length long, slots binary"
    filters = stash(grouped.applyInArrow(_build_filter, schema))
    return Snapshot(batch_df, index.frame, filters.frame, num_buckets)


def _probe_filters(incoming: pa.Table, filters: pa.Table) -> pa.Table:
    is_candidate = np.zeros(len(incoming), bool)
    for row in filters.to_pylist():
        slots = np.frombuffer(row["slots"], np.uint8)
        is_candidate |= FuseFilter(
            row["seed"], row["segment_length"], slots
        ).may_contain(_keys(incoming))
    return incoming.select(["digest", "row_key"]).filter(is_candidate)


def _find_candidate_digests(
    incoming: WriteResult, snapshot: Snapshot, digests_per_bucket: int
) -> DataFrame:
    """Return the incoming digests that may be in the snapshot.

    If the batch is large relative to the snapshot, buckets are salted (``lane``) to limit task size.
    """
    num_salts = max(math.ceil(incoming.rows / snapshot.buckets / digests_per_bucket), 1)
    salt = pmod(F.hash("key"), lit(num_salts))
    digests_df = _assign_buckets(incoming.frame, snapshot.buckets).withColumn(
        "lane", salt
    )
    filters_df = snapshot.filters.withColumn(
        "lane", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    cogrouped = digests_df.groupBy("bucket", "lane").cogroup(
        filters_df.groupBy("bucket", "lane")
    )
    return cogrouped.applyInArrow(_probe_filters, incoming.frame.schema)


def _find_stored_duplicates(
    batch_df: DataFrame, candidates_df: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Match candidates (``leader``) to snapshot documents (``stored``) with byte-identical text."""
    index_df = snapshot.index.withColumnRenamed("row_key", "stored")
    digest_matches = stash(
        candidates_df.withColumnRenamed("row_key", "leader").join(index_df, "digest")
    )

    def lookup_texts(docs: DataFrame, key_col: str) -> DataFrame:
        lookup_keys = digest_matches.reshape(
            digest_matches.frame.select("digest", key_col)
        )
        keyed_df = select_id_and_text(docs).select(row_key().alias(key_col), "text")
        return lookup_join(keyed_df, lookup_keys, [key_col]).distinct()

    duplicates_df = lookup_texts(batch_df, "leader").join(
        lookup_texts(snapshot.documents, "stored"), ["digest", "text"]
    )
    return duplicates_df.select("leader", "stored")


def _group_batch(df: DataFrame) -> DataFrame:
    """Assign each row the canonical row key (``leader``) for its text.

    Only texts that share a digest are compared.
    """
    digests_df = stash(df.drop("text")).frame
    duplicate_digests = stash(
        digests_df.groupBy("digest").count().filter("count > 1").select("digest")
    )
    candidates_df = stash(
        lookup_join(df, duplicate_digests, ["digest"], "semi", keys_like=digests_df)
    ).frame
    groups_df = candidates_df.groupBy("digest", "text").agg(
        F.max("row_key.doc_id").alias("doc_id")
    )
    matched_df = lookup_join(
        candidates_df, stash_without_broadcast(groups_df), ["digest", "text"]
    )
    unique_df = lookup_join(digests_df, duplicate_digests, ["digest"], "anti")
    return union_by_name(
        matched_df.select("row_key", "digest", row_key().alias("leader")),
        unique_df.withColumn("leader", col("row_key")),
    )


def find_batch_duplicates(
    batch_df: DataFrame,
    snapshots: Sequence[Snapshot] = (),
    digest_fn: Digest = sha256,
    digests_per_bucket: int = DIGESTS_PER_BUCKET,
) -> DataFrame:
    """Find duplicates within a batch (doc_id, text) and against all earlier batches' snapshots.

    Returns (row_key, digest, keeper, is_new) for each row. ``keeper`` is the row key of a stored
    document with the same text or, if there is none, of the matching batch row with the largest id.
    All batches must use the same ``digest_fn``.
    """

    def compute_result() -> DataFrame:
        grouped_df = _group_batch(_compute_digests(batch_df, digest_fn))
        if not snapshots:
            return grouped_df.selectExpr(
                "row_key", "digest", "leader AS keeper", "true AS is_new"
            )
        grouped_df = stash(grouped_df).frame
        canonical_rows = stash(
            grouped_df.selectExpr("digest", "leader AS row_key").distinct()
        )
        stored_matches = [
            _find_stored_duplicates(
                batch_df,
                _find_candidate_digests(canonical_rows, snapshot, digests_per_bucket),
                snapshot,
            )
            for snapshot in snapshots
        ]
        return lookup_join(
            grouped_df, stash(union_by_name(*stored_matches)), ["leader"], "left"
        ).selectExpr(
            "row_key",
            "digest",
            "coalesce(stored, leader) AS keeper",
            "stored IS NULL AS is_new",
        )

    return materialize_result(batch_df.sparkSession, compute_result).frame


def _split_into_generations(docs: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split rows into about ``num_batches`` id ranges, with the largest ids first and nulls last."""
    probabilities = [i / num_batches for i in range(1, num_batches)]
    quantiles = (
        docs.approxQuantile("doc_id", probabilities, 0.01) if probabilities else []
    )
    lower_bounds = sorted(
        {min(int(quantile), 2**63 - 1) for quantile in quantiles}, reverse=True
    )
    conditions = [
        col("doc_id").isNotNull() & (col("doc_id") >= doc_id) for doc_id in lower_bounds
    ]
    condition_pairs = pairwise([lit(False), *conditions, lit(True)])
    return [docs.filter(current & ~previous) for previous, current in condition_pairs]


def find_exact_duplicates(
    docs: DataFrame,
    num_batches: int = 2,
    digest_fn: Digest = sha256,
    digests_per_bucket: int = DIGESTS_PER_BUCKET,
) -> DataFrame:
    """Group a corpus (doc_id, text) by identical text and mark each group's largest id as kept.

    The corpus is processed in up to ``num_batches`` batches, largest ids first, which also reduces
    the peak scratch space used by texts. Returns one row per input row: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept``, ``digest`` and ``row_key``.

    Null text is treated as empty. Null ids sort lowest, so ``keep_id`` is null only if every id in
    the group is null. Fully identical rows are all counted, and exactly one row per group is
    ``kept``. Other columns are ignored, and empty input yields an empty result.
    """
    docs = select_id_and_text(docs)

    def compute_result() -> DataFrame:
        batches = _split_into_generations(docs, num_batches)
        snapshots = []
        batch_results = []
        for batch_df in batches:
            batch_results.append(
                find_batch_duplicates(
                    batch_df, snapshots, digest_fn, digests_per_bucket
                )
            )
            if batch_df is not batches[-1]:
                snapshots.append(
                    build_snapshot(batch_df, batch_results[-1], digests_per_bucket)
                )
        results_df = stash(
            union_by_name(*batch_results).withColumn(
                "row", monotonically_increasing_id()
            )
        ).frame
        groups_df = results_df.groupBy("keeper").agg(
            count("*").alias("group_size"),
            F.max(when(col("row_key") == col("keeper"), col("row"))).alias("kept_row"),
        )
        return lookup_join(
            results_df, stash(groups_df.filter("group_size > 1")), ["keeper"], "left"
        ).selectExpr(
            "row_key.doc_id",
            "keeper.doc_id AS keep_id",
            "coalesce(group_size, 1L) AS group_size",
            "coalesce(row = kept_row, true) AS kept",
            "digest",
            "row_key",
        )

    return materialize_result(docs.sparkSession, compute_result).frame


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, preserving all columns."""
    return filter_kept_rows(docs, find_exact_duplicates(docs))
