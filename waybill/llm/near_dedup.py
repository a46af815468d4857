"""Near-duplicate detection using a chosen-path set similarity join.

1. Sketch every text and collapse exact duplicates to their minimum id.
2. Route signatures down the trees of a :class:`~waybill.llm.chosen_path.ChosenPathForest`. Only
   texts that share a node with another text are read again.
3. Compare texts with pivots to merge most near-duplicates into equivalence classes. A node with a
   single class needs no more work, so even a huge duplicate group is never expanded into pairs.
4. Compare signatures exhaustively in nodes with few members outside the main class. Members of the
   remaining, oversized nodes are first regrouped by :mod:`~waybill.llm.prefix_filter`, which never
   separates a similar pair.
5. Pool the resulting candidates across all trees and verify them on the full shingle sets.

All comparisons run in tiles of bounded size and emit edges between classes rather than document
pairs. Only near misses of a large group need superlinear work, as each must be compared with every
member. The same applies to texts that consist almost entirely of the same common passages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.blocks import binary_array, run_offsets, iter_text_blocks
from waybill.llm.chosen_path import (
    TILE_KEYS,
    ChosenPathForest,
    filter_mixed_nodes,
    assign_pivot_tiles,
    filter_shared_nodes,
    assign_tiles,
)
from waybill.llm.documents import (
    Stage,
    select_id_and_text,
    precedence,
    shuffle_join,
    get_shuffle_partitions,
    workspace,
)
from waybill.llm.prefix_filter import build_prefix_nodes
from waybill.llm.shingles import (
    SIGNATURE_LENGTH,
    merge_similar_classes,
    compute_signatures,
)
from waybill.operators.frames import create_literal_df, union_all
from waybill.operators.graphs import connected_components
from waybill.operators.skew import build_lookup_table
from waybill.sources.scratch import materialize

# A tile consists of two blocks, each with about this many signatures or full texts.
_SIGNATURES_PER_BLOCK = 512
_TEXTS_PER_BLOCK = 128

_ROWS_PER_BATCH = 10_000


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    forest: ChosenPathForest = ChosenPathForest(),
) -> DataFrame:
    """Group documents into connected components by the similarity of their shingle sets.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in
    its component) and ``kept``. Every edge is verified on the full shingle sets to be at or above
    the forest's threshold; the forest's recall bounds the false negatives.

    Null and blank texts have no shingles and never match. Long texts are not truncated. Rows with a
    null id are dropped; for duplicate ids, the longest text is used. Other columns are ignored, and
    empty input produces empty output.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    texts = select_id_and_text(docs).withColumn("digest", F.unhex(F.sha2("text", 256)))
    with workspace(docs.sparkSession) as stage:
        sketches = stage(
            _with_canonical_ids(
                stage(_compute_sketches(texts, shingle_words, forest.seed))
            )
        )
        canonical_sketches = sketches.filter("doc_id = original AND n_shingles > 0")
        classes = _SimilarityJoin(
            canonical_sketches, texts, shingle_words, forest, stage
        ).run()
        component_id = F.coalesce("class_id", "original")
        return materialize(
            sketches.join(
                classes.toDF("original", "class_id"), "original", "left"
            ).select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                (F.col("doc_id") == component_id).alias("kept"),
            )
        )


class _SimilarityJoin:
    """State of one similarity join: the candidate texts and the equivalence classes found so far."""

    def __init__(
        self,
        sketches: DataFrame,
        texts: DataFrame,
        width: int,
        forest: ChosenPathForest,
        stage: Stage,
    ) -> None:
        self._forest, self._stage = forest, stage
        self._signatures = sketches.select("doc_id", "signature")
        self._first_nodes = stage(
            filter_shared_nodes(forest.descend(forest.roots(self._signatures)))
        )
        candidates = sketches.join(
            self._first_nodes.select("doc_id").distinct(), "doc_id"
        )
        candidates = stage(candidates.select("doc_id", "digest"))
        self._texts = stage(
            texts.join(candidates, ["doc_id", "digest"], "left_semi").drop("digest")
        )
        self._width = width
        self._threshold = Fraction(forest.threshold).limit_denominator()
        self._link = partial(_link_tile, width, self._threshold)
        self._classes = create_literal_df(
            texts.sparkSession, [], "doc_id long, class_id long"
        )

    def run(self) -> DataFrame:
        """Return the ``class_id`` of every ``doc_id`` that matches another document."""
        stage = self._stage
        self._link_to_pivots(self._first_nodes)
        mixed_nodes = self._mixed(self._first_nodes)
        candidate_dfs = [self._screen(mixed_nodes.filter("NOT is_crowded"))]
        oversized_nodes = mixed_nodes.filter("is_crowded")
        if not oversized_nodes.isEmpty():
            self._link_below(oversized_nodes)
            member_texts = self._texts.join(
                oversized_nodes.select("doc_id").distinct(), "doc_id", "left_semi"
            )
            prefix_nodes = build_prefix_nodes(
                member_texts, self._width, self._threshold, stage
            )
            candidate_dfs.append(self._screen(self._mixed(prefix_nodes)))
        # Many trees yield the same candidates. Pool them by class to shuffle their texts only once.
        candidate_pools = stage(self._classified(union_all(candidate_dfs).distinct()))
        self._confirm(
            assign_tiles(filter_mixed_nodes(candidate_pools), _TEXTS_PER_BLOCK)
        )
        return self._classes

    def _link_to_pivots(self, nodes: DataFrame) -> bool:
        return self._confirm(
            self._classified(assign_pivot_tiles(nodes, _TEXTS_PER_BLOCK))
        )

    def _link_below(self, oversized_nodes: DataFrame) -> None:
        """Split oversized nodes to link matches their pivots missed, until a stride finds none."""
        for _ in range(1, self._forest.max_strides):
            child_nodes = self._forest.descend(
                shuffle_join(oversized_nodes, self._signatures, "doc_id")
            )
            nodes = self._stage(filter_shared_nodes(child_nodes))
            if not self._link_to_pivots(nodes):
                return
            oversized_nodes = self._mixed(nodes).filter("is_crowded")
            if oversized_nodes.isEmpty():
                return

    def _mixed(self, nodes: DataFrame) -> DataFrame:
        mixed_nodes = self._stage(
            filter_mixed_nodes(self._classified(nodes.select("node", "doc_id")))
        )
        return mixed_nodes.withColumn(
            "is_crowded", F.col("outsiders") > self._forest.leaf_size
        )

    def _classified(self, df: DataFrame) -> DataFrame:
        joined = df.join(self._classes, "doc_id", "left")
        return joined.withColumn("class_id", F.coalesce("class_id", "doc_id"))

    def _screen(self, leaves: DataFrame) -> DataFrame:
        """Return members with a signature similar to one in another class, keyed by main class."""
        tiles = shuffle_join(
            assign_tiles(leaves, _SIGNATURES_PER_BLOCK), self._signatures, "doc_id"
        )
        return _apply_per_tile(
            tiles, partial(_screen_tile, self._forest.min_agreement), "node", "doc_id"
        )

    def _confirm(self, tiles: DataFrame) -> bool:
        """Compare full shingle sets per tile and merge matching classes. Return whether any merged."""
        texts = shuffle_join(tiles, self._texts, "doc_id")
        edges = self._stage(_apply_per_tile(texts, self._link, "src", "dst"))
        if edges.isEmpty():
            return False
        components = connected_components(edges).toDF("class_id", "merged_id")
        non_root_members = self._classes.filter("doc_id != class_id").join(
            components, "class_id", "left"
        )
        self._classes = self._stage(
            non_root_members.selectExpr(
                "doc_id", "coalesce(merged_id, class_id) AS class_id"
            ).unionByName(components.toDF("doc_id", "class_id"))
        )
        return True


def _compute_sketches(texts: DataFrame, width: int, seed: int) -> DataFrame:
    """Return one row per id, with its text's ``digest``, ``n_shingles`` and ``signature``."""
    rows = texts.withColumn("precedence", precedence(F.col("text")))
    schema = (
        rows.drop("text").schema.add("n_shingles", "long").add("signature", "binary")
    )
    preferred_row = F.max(
        F.struct("precedence", "digest", "n_shingles", "signature")
    ).alias("best")
    sketches = rows.mapInArrow(partial(_sketch_blocks, width, seed), schema)
    return (
        sketches.groupBy("doc_id")
        .agg(preferred_row)
        .select("doc_id", "best.*")
        .drop("precedence")
    )


def _with_canonical_ids(sketches: DataFrame) -> DataFrame:
    """Add ``original``: the minimum id with identical text. Blank texts keep their own id."""
    canonical_ids = build_lookup_table(
        sketches.filter("n_shingles > 0"),
        ["digest"],
        F.min("doc_id").alias("original"),
        F.count("*").alias("copies"),
    )
    return sketches.join(
        canonical_ids.filter("copies > 1").drop("copies"), "digest", "left"
    ).withColumn("original", F.coalesce("original", "doc_id"))


def _apply_per_tile(df: DataFrame, compare, *names: str) -> DataFrame:
    """Apply ``compare`` to the rows of each tile and return the id pairs it produces."""
    # Tiles are CPU-heavy for their size, so Spark must not coalesce their partitions.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sorted_df = df.repartition(num_partitions, *TILE_KEYS).sortWithinPartitions(
        *TILE_KEYS
    )
    schema = ", ".join(f"{name} long" for name in names)
    return sorted_df.mapInArrow(partial(_compare_tiles, compare, names), schema)


def _sketch_blocks(
    width: int, seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        shingle_counts, signatures = compute_signatures(block["text"], width, seed)
        packed_signatures = binary_array(
            signatures.ravel(),
            2 * SIGNATURE_LENGTH * np.arange(len(shingle_counts) + 1),
        )
        yield (
            block.drop_columns("text")
            .append_column("n_shingles", pa.array(shingle_counts))
            .append_column("signature", packed_signatures)
        )


def _compare_tiles(
    compare, names: tuple[str, str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pairs: list[tuple[int, int]] = []
    for _, tile_slices in groupby(_iter_tile_slices(batches), key=itemgetter(0)):
        pairs += compare(
            pa.concat_batches([tile_slice for _, tile_slice in tile_slices])
        )
        if len(pairs) >= _ROWS_PER_BATCH:
            yield pa.record_batch(list(map(list, zip(*pairs, strict=True))), names)
            pairs = []
    if pairs:
        yield pa.record_batch(list(map(list, zip(*pairs, strict=True))), names)


def _iter_tile_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split each batch at tile boundaries and yield (tile key, slice) pairs."""
    for batch in batches:
        keys = [batch[name].to_numpy() for name in TILE_KEYS]
        for start, end in pairwise(run_offsets(*keys)):
            yield tuple(key[start] for key in keys), batch.slice(start, end - start)


def _screen_tile(min_agreement: int, tile: pa.RecordBatch) -> list[tuple[int, int]]:
    class_ids = tile["class_id"].to_numpy()
    main_class = tile["main_class"][0].as_py()
    signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint16)
    signatures = signatures.reshape(-1, SIGNATURE_LENGTH)
    is_candidate = np.zeros(len(tile), bool)
    for i in np.flatnonzero(class_ids != main_class):
        agreement = (signatures == signatures[i]).sum(axis=1, dtype=np.uint8)
        is_similar = (agreement >= min_agreement) & (class_ids != class_ids[i])
        is_candidate |= is_similar
        is_candidate[i] |= is_similar.any()
    return [
        (main_class, doc_id)
        for doc_id in tile["doc_id"].to_numpy()[is_candidate].tolist()
    ]


def _link_tile(
    width: int, threshold: Fraction, tile: pa.RecordBatch
) -> set[tuple[int, int]]:
    old_class_ids = tile["class_id"].to_numpy()
    new_class_ids = merge_similar_classes(tile["text"], old_class_ids, width, threshold)
    changed = old_class_ids != new_class_ids
    return set(
        zip(
            old_class_ids[changed].tolist(),
            new_class_ids[changed].tolist(),
            strict=True,
        )
    )
