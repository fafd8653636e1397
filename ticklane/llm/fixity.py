"""Audit web archive replicas with Merkle trees (Merkle, 1987).

The leaves are WARC record digests. The levels above are ordered 64 KiB and 16 MiB offset ranges,
files, file buckets, and one root per replica. The audit stops early if the roots match. Otherwise it
descends through mismatched nodes only, and rereads just the records that differ.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklane.llm.frames import join_lookup
from ticklane.llm.warc import inspect_records, scan_records
from ticklane.sources.scratch import materialize

_FILE_BUCKETS = 4_096


@dataclass(frozen=True)
class MerkleTrees:
    """One DataFrame per tree level, leaves first, with a ``digest`` for each ``replica`` and ``node``."""

    replicas: tuple[str, ...]
    levels: tuple[DataFrame, ...]

    def roots(self) -> dict[str, str | None]:
        """Return each replica's root digest, or None for a replica with no records."""
        return dict.fromkeys(self.replicas) | dict(
            self.levels[-1].select("replica", "digest").collect()
        )


def build_trees(
    spark: SparkSession, folders: Mapping[str, str], range_bytes: int = 128 << 20
) -> MerkleTrees:
    """Build a Merkle tree per replica from a name-to-directory mapping, reading in splits of ``range_bytes``."""
    scans = (
        scan_records(spark, folders[name], range_bytes).withColumn(
            "replica", F.lit(name)
        )
        for name in folders
    )
    levels = [
        materialize(
            reduce(DataFrame.union, scans).withColumn(
                "node", _node_key(F.col("file"), F.col("offset"))
            )
        )
    ]
    children = F.to_json(F.sort_array(F.collect_list(F.struct("node", "digest"))))
    for parent_key in _parent_keys():
        nodes = (
            levels[-1]
            .groupBy("replica", parent_key.alias("parent"))
            .agg(F.sha2(children, 256).alias("digest"))
        )
        levels.append(materialize(nodes.withColumnRenamed("parent", "node")))
    return MerkleTrees(tuple(folders), tuple(levels))


def locate_corruption(trees: MerkleTrees) -> DataFrame:
    """Return one row per faulty copy of a record that differs between replicas; empty if the roots match.

    The result has ``replica``, ``file``, ``offset``, ``length``, ``record_id``, ``target_uri``, a
    ``good_replica`` to repair from (if any), and the ``fault``:

    - ``damaged``: the copy fails its own length, compression or digest check.
    - ``missing``: no record starts at this offset in this replica, so its length is null.
    - ``outvoted``: the copy is intact, but more replicas agree on different content or on having no record.
    - ``disputed``: intact copies differ and the vote is tied. A present record wins a tie with a missing one.

    Records are matched by file name and offset, so duplicates remain distinct. Inserted or deleted bytes
    make the rest of that file differ. Corruption shared by all replicas is not reported.
    """
    mismatched_nodes = _differing(trees.levels[-1], trees)
    for level, parent_key in reversed(list(zip(trees.levels, _parent_keys()))):
        if mismatched_nodes.isEmpty():
            return _find_faults(trees.levels[0].limit(0), mismatched_nodes, trees)
        children = join_lookup(level, parent_key, mismatched_nodes, "node", "left_semi")
        mismatched_nodes = _differing(children, trees)
    return _find_faults(children, mismatched_nodes, trees)


def _node_key(file: Column, slot: Column) -> Column:
    return F.struct(file.alias("file"), slot.cast("long").alias("slot"))


def _parent_keys() -> list[Column]:
    """Return the expressions mapping a ``node`` to its parent key, one per level below the root."""
    file = F.col("node.file")
    slot = F.col("node.slot")
    return [
        _node_key(file, F.shiftright(slot, 16)),
        _node_key(file, F.shiftright(slot, 8)),
        _node_key(file, F.lit(0)),
        _node_key(F.lit(""), F.pmod(F.xxhash64(file), F.lit(_FILE_BUCKETS))),
        _node_key(F.lit(""), F.lit(0)),
    ]


def _differing(nodes: DataFrame, trees: MerkleTrees) -> DataFrame:
    is_mismatched = (F.count("*") < len(trees.replicas)) | (
        F.min("digest") != F.max("digest")
    )
    return materialize(
        nodes.groupBy("node")
        .agg(is_mismatched.alias("differs"))
        .filter("differs")
        .select("node")
    )


def _find_faults(
    leaves: DataFrame, mismatched_nodes: DataFrame, trees: MerkleTrees
) -> DataFrame:
    expected_copies = mismatched_nodes.withColumn(
        "replica", F.explode(F.lit(list(trees.replicas)))
    )
    copies = inspect_records(expected_copies.join(leaves, ["node", "replica"], "left"))
    record_window = Window.partitionBy("node")
    is_present = F.col("digest").isNotNull()
    is_damaged = is_present & ~F.col("is_intact")
    votes = 2 * F.count("*").over(
        Window.partitionBy("node", "digest")
    ) + is_present.cast("int")
    with_votes = copies.withColumn("votes", F.when(is_damaged, 0).otherwise(votes))
    ranked = with_votes.withColumn(
        "leads", ~is_damaged & (F.col("votes") == F.max("votes").over(record_window))
    )
    is_tied = (
        F.size(
            F.collect_set(F.when(F.col("leads"), F.col("digest"))).over(record_window)
        )
        > 1
    )
    minority_fault = F.when(is_present, "outvoted").otherwise("missing")
    fault = (
        F.when(is_damaged, "damaged")
        .when(~F.col("leads"), minority_fault)
        .when(is_tied, "disputed")
    )
    good_replica = F.when(
        ~is_tied,
        F.min(F.when(F.col("leads") & is_present, F.col("replica"))).over(
            record_window
        ),
    )
    best_copy = F.max(F.struct(is_present, "votes", "record_id", "target_uri")).over(
        record_window
    )
    classified = ranked.select(
        "replica",
        "node.file",
        F.col("node.slot").alias("offset"),
        "length",
        *(best_copy[header].alias(header) for header in ("record_id", "target_uri")),
        good_replica.alias("good_replica"),
        fault.alias("fault"),
    )
    return classified.filter(F.col("fault").isNotNull())
