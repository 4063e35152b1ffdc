"""Exact Jaccard similarity self-join of word n-gram sets, using prefix trees.

Two similar sets share a prefix token, and each set is assigned to the partition (*cell*) of the smallest id
that it shares one with. A cell's sets are indexed in prefix trees, which are probed by the cell itself and by
the smaller cells that it shares a prefix token with.

A task holds one build-side split (*tile*) and one probe-side split (*lane*) of a cell, both of bounded weight.
A multi-tile cell is nearly always one large duplicate cluster. Its tiles are first joined independently, and the
sets they connect are marked *settled* and not compared with each other again, so the cost is linear in its size.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import from_binary
from tillroll.llm.blocks import TextBlocks
from tillroll.llm.columns import PassthroughColumns
from tillroll.llm.prefix_tree import PrefixTree
from tillroll.llm.scratch import scratch_tables
from tillroll.llm.shingles import ordered_sets
from tillroll.llm.workers import BATCH_BYTES
from tillroll.operators.graph import CheckpointFn, connected_components
from tillroll.operators.joins import find_hot_keys, join_skewed
from tillroll.sources.tables import store

TILE_WEIGHT = 250_000
# A set's weight is its shared token count plus this overhead for tree nodes, which caps the short sets per tile.
_SET_WEIGHT = 100
# Number of sets per cell that are replicated to all of its tiles, to connect components across tiles.
_NUM_ANCHORS = 8


def similarity_classes(
    docs: DataFrame,
    ngram: int = 5,
    threshold: float = 0.8,
    *,
    count_links: bool = False,
    block_bytes: int = BATCH_BYTES,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Cluster documents whose sets of ``ngram``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected
    component. ``count_links`` adds ``n_links``, the number of other rows that match directly. This requires an
    all-pairs comparison within large duplicate clusters, which is otherwise avoided.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``ngram`` words forms a
    single shingle. A null or blank text has no shingles and matches nothing. Rows with the same id belong
    to the same component. Rows with a null id are dropped. Other columns are ignored.
    """
    if ngram < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "ngram must be at least 1, and threshold above 0 and at most 1."
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    blocks = TextBlocks(
        docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL"),
        block_bytes,
    )
    # The intermediate tables are smaller than the input text, so one file per full block or per core is enough.
    max_files = max(
        blocks.full_blocks, docs.sparkSession.sparkContext.defaultParallelism
    )
    with scratch_tables(docs.sparkSession, max_files) as checkpoint:
        sets = checkpoint(ordered_sets(blocks, ngram, exact_threshold), "ordered_sets")
        links = _PrefixTreeJoin(exact_threshold, tile_weight, checkpoint).links(
            sets.filter("shared > 0"), settle=not count_links
        )
        edges = (
            links.select("set_id", "joined_to")
            .union(sets.select("doc_id", "set_id"))
            .toDF("node", "neighbour")
        )
        components = connected_components(edges, checkpoint).toDF("doc_id", "component")
        columns = [
            "doc_id",
            "size AS n_shingles",
            "coalesce(component, doc_id) AS component_id",
        ]
        if count_links:
            sets = sets.join(
                links.groupBy("set_no").agg(F.sum("linked").alias("linked")),
                "set_no",
                "left",
            )
            columns.append("copies - 1 + coalesce(linked, 0) AS n_links")
        return store(
            sets.join(components, "doc_id", "left").selectExpr(*columns),
            "similarity_classes",
        )


def drop_near_duplicates(
    docs: DataFrame, ngram: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`similarity_classes` cluster, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are always kept.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    duplicate_ids = (
        similarity_classes(docs, ngram, threshold)
        .filter("doc_id <> component_id")
        .select("doc_id")
    )
    deduplicated = passthrough.rows.filter("doc_id IS NOT NULL").join(
        duplicate_ids, "doc_id", "left_anti"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
    )
    deduplicated = (
        deduplicated.withColumn("repeat", row_number)
        .filter("repeat = 1")
        .drop("repeat")
    )
    return passthrough.restore(
        deduplicated.unionByName(passthrough.rows.filter("doc_id IS NULL"))
    )


@dataclass(frozen=True)
class _PrefixTreeJoin:
    threshold: Fraction
    tile_weight: int
    keep: CheckpointFn

    def links(self, sets: DataFrame, settle: bool) -> DataFrame:
        """Return enough (``set_id``, ``joined_to``) edges to recover the similarity graph's connected components."""
        cells = self._cells(sets)
        large_cells = self._large_cells(cells)
        if large_cells.isEmpty():
            return self._join_tiles(sets, self._seats(cells, hot=[]))
        hot_keys = find_hot_keys(large_cells, ["cell"], "members")
        if not settle:
            return self._join_tiles(sets, self._seats(cells, hot_keys))

        tile_assignments = join_skewed(
            cells, large_cells, ["cell"], "inner", hot=hot_keys
        ).selectExpr(
            "set_no",
            "cell",
            "tiles",
            "1L AS lanes",
            "true AS stored",
            "array_contains(anchors, set_id) AS roams",
        )
        first_pass_links = self._join_tiles(sets, self.keep(tile_assignments, "seats"))
        cell_updates = first_pass_links.filter("is_anchored").select(
            "set_no", _cell_struct("joined_to", settled=True).alias("new_cell")
        )
        updated_cells = cells.join(cell_updates, "set_no", "left").withColumn(
            "cell", F.coalesce("new_cell", "cell")
        )
        cells = self.keep(updated_cells.drop("new_cell"), "cells")
        return first_pass_links.union(
            self._join_tiles(sets, self._seats(cells, find_hot_keys(cells, ["cell"])))
        )

    def _cells(self, sets: DataFrame) -> DataFrame:
        """Assign each set to a ``cell`` and collect its ``postings``, the prefix tokens at which a match can start.

        ``reach`` is the maximum size of a matching set, given that this token is the first one the two share.
        For the smaller of two similar sets, ``reach`` is therefore at least its own size.
        """
        p, q = self.threshold.as_integer_ratio()
        max_match_size = F.expr(f"(shared - place) * {p + q} DIV {p} - size")
        postings = sets.select(
            "set_no",
            "set_id",
            "size",
            "shared",
            F.posexplode("prefix").alias("place", "token"),
        )
        postings = postings.withColumn("reach", max_match_size)
        tokens = postings.groupBy("token").agg(
            F.min("set_id").alias("leader"),
            F.expr("count(*) > 1 AND any(reach >= size) AS starts_match"),
        )
        # A set is never split, so cap its weight to stop a very large one from counting as several tiles.
        weight = F.least(
            F.col("shared") + _SET_WEIGHT, F.lit(max(self.tile_weight // 2, 1))
        )
        set_leaders = (
            join_skewed(postings, tokens.filter("starts_match"), ["token"], "inner")
            .groupBy("set_no", "set_id", "size", weight.alias("weight"))
            .agg(
                F.min("leader").alias("leader"),
                F.collect_list(F.struct("token", "reach")).alias("postings"),
            )
        )
        return self.keep(
            set_leaders.withColumn("cell", _cell_struct("leader", settled=False)).drop(
                "leader"
            ),
            "cells",
        )

    def _large_cells(self, cells: DataFrame) -> DataFrame:
        bucket = _assign_split(F.lit(_NUM_ANCHORS))
        anchors = F.array_compact(
            F.array(
                *(
                    F.min(F.when(bucket == i, F.col("set_id")))
                    for i in range(_NUM_ANCHORS)
                )
            )
        )
        size_aggs = F.count("*").alias("members"), self._shares(F.sum("weight")).alias(
            "tiles"
        )
        return self.keep(
            cells.groupBy("cell")
            .agg(*size_aggs, anchors.alias("anchors"))
            .filter("tiles > 1"),
            "large_cells",
        )

    def _visits(self, cells: DataFrame) -> DataFrame:
        """Find candidate cell pairs. The side with fewer candidate sets (``cell``) probes the other (``host``)."""
        entries = (
            cells.select("cell", "size", F.inline("postings"))
            .groupBy("token", "cell")
            .agg(
                F.count("*").alias("holders"),
                F.min("size").alias("size"),
                F.max("reach").alias("reach"),
            )
            .selectExpr("token", "struct(cell, holders) AS side", "size", "reach")
        )
        smaller_entries = entries.filter("reach >= size").toDF(
            "token", "other", "other_size", "other_reach"
        )
        cell_pairs = (
            entries.join(smaller_entries, "token")
            .filter(
                "side.cell <> other.cell AND size <= other_reach AND other_size <= reach"
            )
            .selectExpr("least(side, other) AS one", "greatest(side, other) AS two")
            .groupBy(
                F.col("one.cell").alias("first"), F.col("two.cell").alias("second")
            )
            .agg(F.expr("max(one.holders) >= max(two.holders) AS first_hosts"))
        )
        join_sides = (
            "if(first_hosts, second, first) AS cell",
            "if(first_hosts, first, second) AS host",
        )
        return self.keep(cell_pairs.selectExpr(*join_sides), "visits")

    def _seats(self, cells: DataFrame, hot: list[int]) -> DataFrame:
        """Return one row per set and cell where the set is on the build side (``stored``) or probe side (``roams``)."""
        local_assignments = cells.selectExpr(
            "set_no", "weight", "cell", "true AS stored", "NOT cell.settled AS roams"
        )
        cross_cell_probes = join_skewed(
            cells, self._visits(cells), ["cell"], "inner", hot=hot
        )
        assignments = local_assignments.union(
            cross_cell_probes.selectExpr("set_no", "weight", "host", "false", "true")
        )
        layouts = assignments.groupBy("cell").agg(
            F.count("*").alias("seats"),
            self._shares(F.expr("sum(if(stored, weight, 0))")).alias("tiles"),
            self._shares(F.expr("sum(if(roams, weight, 0))")).alias("lanes"),
        )
        non_default_layouts = self.keep(layouts.filter("tiles * lanes <> 1"), "layouts")
        with_layouts = join_skewed(
            assignments,
            non_default_layouts,
            ["cell"],
            hot=find_hot_keys(non_default_layouts, ["cell"], "seats"),
        )
        return with_layouts.fillna(1, ["tiles", "lanes"]).filter("lanes > 0")

    def _join_tiles(self, sets: DataFrame, assignments: DataFrame) -> DataFrame:
        """Replicate build-side sets across lanes and probe-side sets across tiles, then join each (tile, lane) pair."""
        task_ids_sql = """array_union(
            if(stored, sequence(tile * lanes, tile * lanes + lanes - 1), array()),
            if(roams, sequence(lane, tiles * lanes - 1, lanes), array()))"""
        task_inputs = (
            assignments.join(
                sets.select("set_no", "set_id", "size", "copies", "tokens"), "set_no"
            )
            .withColumns(
                {"tile": _assign_split("tiles"), "lane": _assign_split("lanes")}
            )
            .withColumn("task", F.explode(F.expr(task_ids_sql)))
            .selectExpr(
                *(
                    "cell",
                    "task",
                    "set_no",
                    "set_id",
                    "size",
                    "copies",
                    "tokens",
                    "roams",
                ),
                "stored AS at_home",
                "stored AND task DIV lanes = tile AS in_tree",
                "(roams OR NOT cell.settled) AND task % lanes = lane AS probes",
            )
        )
        threshold = self.threshold
        schema = (
            "set_no long, set_id long, joined_to long, linked long, is_anchored boolean"
        )
        links = task_inputs.groupBy("cell", "task").applyInArrow(
            lambda tile: _join_tile(tile, threshold), schema
        )
        return self.keep(links, "links")

    def _shares(self, total_weight: Column) -> Column:
        return F.ceil(total_weight / self.tile_weight)


def _cell_struct(leader_column: str, settled: bool) -> Column:
    return F.struct(
        F.col(leader_column).alias("leader"), F.lit(settled).alias("settled")
    )


def _assign_split(num_splits: Column | str) -> Column:
    return F.pmod(F.xxhash64("set_no"), num_splits)


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each matched set's smallest connected id in this tile and its matching document count (``linked``)."""
    tile = tile.sort_by([("set_id", "ascending"), ("set_no", "ascending")])
    ids, sizes, doc_counts, in_tree, is_probe, is_local, probes_all_tiles = (
        tile[name].to_numpy()
        for name in (
            "set_id",
            "size",
            "copies",
            "in_tree",
            "probes",
            "at_home",
            "roams",
        )
    )
    tree = PrefixTree(
        *from_binary(tile["tokens"], np.int64), sizes, np.flatnonzero(in_tree)
    )
    roots = np.arange(len(ids))
    link_counts = np.zeros(len(ids), np.int64)
    for probe_idx, matches in tree.join(np.flatnonzero(is_probe), threshold):
        # A pair from the same cell is found twice, once in each direction, so keep only one.
        matches = matches[(matches < probe_idx) | ~is_local[matches]]
        link_counts[probe_idx] += doc_counts[matches].sum()
        link_counts[matches] += doc_counts[probe_idx]
        if (roots[matches] != roots[probe_idx]).any():
            roots_to_merge = np.append(roots[matches], roots[probe_idx])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    links = {
        "set_no": tile["set_no"],
        "set_id": ids,
        "joined_to": ids[roots],
        "linked": link_counts,
    }
    return pa.table(links | {"is_anchored": in_tree & probes_all_tiles[roots]}).filter(
        link_counts > 0
    )
