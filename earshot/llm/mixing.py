"""Mix sources to target weights, interleaved evenly across the training run.

Each source's documents are shuffled, concatenated (and reshuffled for each epoch if the source must
repeat), then split into blocks of equal word count. The run is a sequence of slots, one per block.
Slot ``i`` maps to the golden-ratio point ``i / phi mod 1``, which falls in one source's interval of
the cumulative weights, and a source's n-th slot gets its n-th block. Any window of the run then
matches every source's share to within a few blocks, whereas the error of random sampling would grow
with the square root of the window size.

All tables stay distributed, including the sources table, and large sources are ranked in parallel.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    xxhash64,
)

from earshot.llm.documents import row_key, select_documents_by_key
from earshot.llm.expressions import extract_words
from earshot.operators.joins import join_lookup
from earshot.operators.ranking import add_row_positions, add_prefix_sums
from earshot.sources.workspace import materialize

_CONTENT = ("text", "source")
_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2
# Points are matched to sources with an equi-join on cells of this many consecutive points.
_POINTS_PER_CELL = 256


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing.

    The mix has ``share`` times the corpus word count and uses no word over ``max_repeats`` times.
    """

    share: float = 1.0
    max_repeats: int = 3
    block_words: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A planned mix.

    ``documents`` has ``document, row_key, source, size, source_size, target`` for every input row.
    ``spans`` defines the run as ``slot, place, document, doc_id, source, first_word, words``. Each
    row assigns a range of a document's words to a slot, starting at word offset ``place`` in it.
    """

    documents: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``doc_id`` and the word count ``taken``, including repeats."""
        sampled_words = self.spans.groupBy("document").agg(
            F.sum("words").alias("taken")
        )
        doc_usage = self.documents.join(sampled_words, "document", "left").fillna(
            0, "taken"
        )
        return doc_usage.withColumn("doc_id", col("row_key.doc_id"))

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` as many times as the mix samples it.

        A document truncated by its source's quota counts if at least half of it is sampled.
        """
        copy_count = F.sum(expr("(2 * taken + size) div (2 * size)")).alias("copies")
        sampled_keys = (
            self.usage().filter(col("taken") > 0).groupBy("row_key").agg(copy_count)
        )
        return select_documents_by_key(docs, materialize(sampled_keys), _CONTENT)


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to use as a null-safe join key."""
    return struct("source").alias("source_key")


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Return ``source, weight``, assigning weights round-robin in code point order, nulls last."""
    sources = docs.select("source").distinct()
    numbered, _ = add_row_positions(sources, [col("source").asc_nulls_last()])
    weights = array(*(lit(float(weight)) for weight in cycle))
    weight_index = (col("position") % len(cycle)).cast("int")
    return numbered.select("source", get(weights, weight_index).alias("weight"))


def _allocate_word_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate words by weight, redistributing the excess until no source exceeds its limit."""
    size = col("source_size")
    weight = col("weight")
    limit = size * settings.max_repeats
    words_per_weight = 0.0
    while True:
        is_capped = limit <= weight * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(when(is_capped, limit).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (settings.share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", least(limit, weight * words_per_weight))
        words_per_weight = next_words_per_weight


def _plan_sources(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's word target, block count, and global block and word offsets."""
    source_sizes = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    weight = greatest(F.sum("weight").cast("double"), lit(0.0)).alias("weight")
    weighted_sources = source_sizes.join(
        weights.groupBy(_null_safe_source_key()).agg(weight), "source_key", "left"
    )
    sources = _allocate_word_targets(
        materialize(weighted_sources.fillna(0.0, "weight")), settings
    )
    sources = sources.withColumn("quota", F.round("target").cast("bigint")).withColumns(
        {
            "blocks": expr(
                f"(quota + {settings.block_words - 1}) div {settings.block_words}"
            ),
            "epochs": expr(
                "if(quota = 0, 0, (quota + source_size - 1) div source_size)"
            ),
        }
    )
    stream_length = col("epochs") * col("source_size")
    return add_prefix_sums(
        sources, ["source_key"], first_block="blocks", stream_start=stream_length
    )


def find_golden_ratio_stride(num_slots: int) -> int:
    """Find a stride near ``num_slots / phi`` whose multiples visit every grid point exactly once.

    On this grid every source gets exactly its number of slots. Among nearby strides, the one
    with the smallest terms in its continued fraction spreads the points most evenly.
    """

    def sum_continued_fraction_terms(stride: int) -> int:
        dividend, total = num_slots, 0
        while stride:
            total += dividend // stride
            dividend, stride = stride, dividend % stride
        return total

    ideal_stride = round(num_slots / _GOLDEN_RATIO)
    candidates = range(max(ideal_stride - 100, 1), ideal_stride + 100)
    coprime_strides = (
        stride for stride in candidates if math.gcd(stride, num_slots) == 1
    )
    return min(
        coprime_strides,
        key=lambda stride: (
            sum_continued_fraction_terms(stride),
            abs(stride - ideal_stride),
        ),
    )


def _schedule_blocks(sources: DataFrame) -> DataFrame:
    """Return ``slot, block``, assigning each slot a block numbered globally across sources."""
    num_slots = sources.agg(F.sum("blocks")).first()[0] or 0
    point = (
        col("id").cast("decimal(19,0)")
        * find_golden_ratio_stride(num_slots)
        % max(num_slots, 1)
    )
    points = sources.sparkSession.range(num_slots).select(
        col("id").alias("slot"), point.cast("bigint").alias("point")
    )
    block_ranges = sources.filter(col("blocks") > 0).select(
        "first_block", (col("first_block") + col("blocks") - 1).alias("last_block")
    )
    first_cell, last_cell, point_cell = (
        expr(f"{name} div {_POINTS_PER_CELL}")
        for name in ("first_block", "last_block", "point")
    )
    cells = block_ranges.withColumn("cell", explode(sequence(first_cell, last_cell)))
    candidates = points.withColumn("cell", point_cell).join(cells, "cell")
    slots = candidates.filter(
        col("point").between(col("first_block"), col("last_block"))
    )
    ranked, _ = add_row_positions(
        slots.select("first_block", "slot"), ["first_block", "slot"]
    )
    return ranked.select("slot", col("position").alias("block"))


def _blocks(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """Return the document spans that make up each ``block``."""
    doc_epochs = documents.filter((col("size") > 0) & (col("epochs") > 0)).withColumn(
        "epoch", explode(sequence(lit(1), "epochs"))
    )
    shuffled = doc_epochs.withColumn(
        "draw", xxhash64(lit(settings.seed), "epoch", "row_key")
    )
    sort_keys = ["first_block", "epoch", "draw", "row_key", "document"]
    doc_offsets = (
        add_prefix_sums(shuffled, sort_keys, words_before="size")
        .withColumn("begin", col("words_before") - col("stream_start"))
        .withColumn("end", least(col("begin") + col("size"), "quota"))
        .filter(col("begin") < col("quota"))
    )
    block_size = settings.block_words
    block_indices = expr(
        f"sequence(`begin` div {block_size}, (`end` - 1) div {block_size})"
    )
    block_start = col("rank") * block_size
    span_start = greatest("begin", block_start)
    return doc_offsets.withColumn("rank", explode(block_indices)).select(
        (col("first_block") + col("rank")).alias("block"),
        (span_start - block_start).alias("place"),
        "document",
        "row_key.doc_id",
        "source_key.source",
        (span_start - col("begin")).alias("first_word"),
        (least("end", block_start + block_size) - span_start).alias("words"),
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan the mix of ``docs`` (``doc_id, text, source``) by ``weights`` (``source, weight``).

    Sizes are measured in words, and each source meets its target to the nearest word. The plan is
    deterministic for given rows and seed. Null is treated as a regular source. Sources without a
    positive weight and null or empty texts contribute nothing. Every row is a separate document,
    even if it is a duplicate or has no ``doc_id``, and long documents span multiple blocks. Other
    columns are ignored, and empty input produces an empty mix.
    """
    doc_sizes = materialize(
        docs.select(
            monotonically_increasing_id().alias("document"),
            row_key(_CONTENT),
            _null_safe_source_key(),
            array_size(extract_words(col("text"))).cast("bigint").alias("size"),
        )
    )
    sources = _plan_sources(doc_sizes, weights, settings)
    documents = join_lookup(doc_sizes, sources, "source_key")
    spans = (
        _schedule_blocks(sources)
        .join(_blocks(documents, settings), "block")
        .drop("block")
    )
    output_cols = [
        "document",
        "row_key",
        "source_key.source",
        "size",
        "source_size",
        "target",
    ]
    return MixPlan(documents.select(*output_cols), spans)
