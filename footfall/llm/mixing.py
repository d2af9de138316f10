"""Mixing sources to target weights in fixed-length blocks of words, by built-in functions only.

1. Each source's documents are laid end to end in a random order and cut into blocks.
2. The blocks that each source owes are scattered over the output shards. A shard's counts are a
   multinomial draw conditioned on the sources' totals, so the targets are met to the word.
3. A source's n-th slot takes the block at place n of a pseudorandom permutation, a new one for
   each pass (*epoch*) through the source. No block comes again before all others have come.

All of that is worked out on sizes alone. Texts are joined in last, by index.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from footfall.llm.documents import document_key, unwrap_documents, wrap_documents
from footfall.llm.words import WORD_PATTERN
from footfall.operators.joins import join_on
from footfall.operators.ranking import top_per_group
from footfall.operators.windows import SlicedWindow
from footfall.session import materialize, materialize_with_metrics, store

_SHUFFLE_ROUNDS = 48
_TICKETS_PER_BUNDLE = 64
_MAX_BROADCAST_SOURCES = 100_000

Weights = Mapping[str | None, float] | Sequence[float]


def permute_index(index: Column, count: Column, *secret: Column | str) -> Column:
    """Map 0 to `count` - 1 onto itself by swap-or-not (Hoang et al., CRYPTO 2012), row by row."""

    def swap_or_not(at: Column, turn: Column) -> Column:
        partner = pmod(shiftright(turn, 1) - at, count)
        return when(xxhash64(turn, greatest(at, partner)) < 0, partner).otherwise(at)

    turns = transform(lit(list(range(_SHUFFLE_ROUNDS))), lambda n: xxhash64(*secret, n))
    return aggregate(turns, index.cast("long"), swap_or_not)


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


@dataclass(frozen=True)
class Mixer:
    """The recipe of a mix.

    `weights` maps sources to weights, others getting none, or is a list that repeats over the
    sources in code point order, null last. The sources share `budget` times all words by weight.
    None gives over `max_epochs` times its size; the excess goes to the others by weight.
    """

    weights: Weights
    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0:
            raise ValueError("Give at least one weight, and none that is negative")

    def mix(self, docs: DataFrame) -> Mixture:
        """Plan the mix of documents that have a `source`; the same rows always give the same plan.

        Null is a source like any other, texts that are null or blank have no words to take, and
        each repeat of a row is a document of its own. An empty table gives an empty mix.
        """
        size = (
            zeroifnull(regexp_count("text", lit(WORD_PATTERN)))
            .cast("long")
            .alias("size")
        )
        row = monotonically_increasing_id().alias("row")
        sizes = store(docs.select(document_key(), row, "source", size), "sizes")
        sources, found = materialize_with_metrics(self._targets(sizes))
        if found["rows"] <= _MAX_BROADCAST_SOURCES:
            sources = broadcast(sources)
        slots = self._slots(self._shard_counts(sources), sources)
        pieces = join_on(self._pieces(sizes), slots, ["source", "block"])
        words = least("words", col("length") - col("offset"))
        pieces = store(pieces.withColumn("words", words).filter("words > 0"), "pieces")
        return Mixture(docs, sizes, sources, pieces)

    def _weight(self) -> Column:
        if isinstance(self.weights, Mapping):
            named = {
                name: float(w) for name, w in self.weights.items() if name is not None
            }
            names = lit(list(named)).cast("array<string>")
            listed = map_from_arrays(names, lit(list(named.values())))[col("source")]
            unnamed = when(isnull("source"), float(self.weights.get(None, 0)))
            return coalesce(unnamed, listed, lit(0.0))
        place = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        return get(lit([float(w) for w in self.weights]), place % len(self.weights))

    def _targets(self, sizes: DataFrame) -> DataFrame:
        """Each source's `target`, and the `quota` of words and the `draws` of blocks that meet it.

        Resharing ends with the sources of least room per weight at their caps. Of all the ways to
        cap the first few in that order, it is the one that leaves the others most per weight.
        """
        weight = col("weight")
        cap = (col("source_size") * self.max_epochs).cast("double")
        order = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source")
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        everyone = order.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        all_words = F.sum("source_size").over(everyone) * self.budget
        words_left = all_words - zeroifnull(F.sum(cap).over(before))
        weight_left = F.sum(weight).over(everyone) - zeroifnull(
            F.sum(weight).over(before)
        )
        words_per_weight = zeroifnull(F.max("level").over(everyone))
        return (
            sizes.groupBy("source")
            .agg(F.sum("size").alias("source_size"))
            .withColumn("weight", self._weight())
            .withColumn("level", when(weight > 0, try_divide(words_left, weight_left)))
            .withColumn("target", least(cap, weight * words_per_weight))
            .withColumn("quota", F.round("target").cast("long"))
            .withColumn("draws", self._blocks_for(col("quota")))
            .withColumn("first_ticket", zeroifnull(F.sum("draws").over(before)))
            .drop("level")
        )

    def _blocks_for(self, words: Column) -> Column:
        """The blocks that hold so many of a source's words; every epoch ends with a short one."""
        size = greatest("source_size", lit(1))
        per_epoch, rest = (
            self._block_of(n + self.block_words - 1) for n in (size, words % size)
        )
        return _int_div(words, size) * per_epoch + rest

    def _block_of(self, word: Column) -> Column:
        return _int_div(word, self.block_words)

    def _shard_counts(self, sources: DataFrame) -> DataFrame:
        """Shuffle a ticket for every draw into the shards, and `count` each source's in each."""
        tickets = sources.agg(F.sum("draws")).first()[0] or 1
        starts = sequence(lit(0), col("draws") - 1, lit(_TICKETS_PER_BUNDLE))
        bundles = sources.filter("draws > 0").withColumn("start", explode(starts))
        in_bundle = least(col("draws") - col("start"), lit(_TICKETS_PER_BUNDLE))
        dealt = bundles.repartition("source", "start").withColumn(
            "n", _explode_range(in_bundle)
        )
        ticket = col("first_ticket") + col("start") + col("n")
        shard = _int_div(
            permute_index(ticket, lit(tickets), lit(self.seed)), self.shard_blocks
        )
        return materialize(dealt.groupBy("source", shard.alias("shard")).count())

    def _slots(self, counts: DataFrame, sources: DataFrame) -> DataFrame:
        """For each `slot` of each `shard`: the `source`, `epoch`, `block` and its `length`."""
        by_shard = SlicedWindow.over_numbers(["source"], "shard")
        counted = by_shard.scan(counts, running={"through": col("count")})
        draw = col("through") - col("n") - 1
        per_epoch = self._blocks_for(col("source_size"))
        turn, size = col("turn"), col("source_size")
        full_blocks = _int_div(size, self.block_words)
        block = permute_index(turn, full_blocks, lit(self.seed), "source", "epoch")
        owed = least(col("quota") - col("epoch") * size, size) - turn * self.block_words
        shuffled = Window.partitionBy("shard").orderBy(
            xxhash64(lit(self.seed), "source", "epoch", "turn")
        )
        return (
            join_on(counted, sources, ["source"])
            .withColumn("n", _explode_range(col("count")))
            .withColumns({"epoch": _int_div(draw, per_epoch), "turn": draw % per_epoch})
            .withColumn("slot", row_number().over(shuffled) - 1)
            .select(
                "shard",
                "slot",
                "source",
                "epoch",
                when(turn < full_blocks, block).otherwise(turn).alias("block"),
                least(owed, lit(self.block_words)).alias("length"),
            )
        )

    def _pieces(self, sizes: DataFrame) -> DataFrame:
        """Cut rows at block ends: `words` from the row's word `start` lie at a block's `offset`."""
        drawn = sizes.filter("size > 0").withColumn(
            "draw", xxhash64(lit(self.seed), "key")
        )
        # About the square root of the rows in slices keeps both a slice and their list small.
        slices = shiftright("draw", 63 - sizes.count().bit_length() // 2)
        laid_out = SlicedWindow(["source"], ["draw", "key", "row"], slices, lit(True))
        end = col("end")
        begin = col("end") - col("size")
        blocks = sequence(self._block_of(begin), self._block_of(end - 1))
        block_begin = col("block") * self.block_words
        first = greatest(begin, block_begin)
        last = least(end, block_begin + self.block_words)
        extent = {
            "start": first - begin,
            "words": last - first,
            "offset": first - block_begin,
        }
        return (
            laid_out.scan(drawn, running={"end": col("size")})
            .withColumn("block", explode(blocks))
            .withColumns(extent)
            .select("key", "row", "size", "source", "block", "start", "words", "offset")
        )


@dataclass(frozen=True)
class Mixture:
    """A planned mix: `pieces` says which words of which row go where."""

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Each row's `size`, its source's size and `target`, and the words `taken` from it."""
        taken = self.pieces.groupBy("row").agg(F.sum("words").alias("taken"))
        rows = self.sizes.join(taken, "row", "left").withColumn(
            "taken", zeroifnull("taken")
        )
        described = join_on(rows, self.sources, ["source"])
        return described.select(
            "key.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """The mix as the documents' own rows, each once for every epoch that takes from it.

        A document that an epoch takes only in part has just those words as its `text`.
        """
        spans = sort_array(collect_list(struct("start", "words"))).alias("spans")
        is_whole = (F.sum("words") == col("size")).alias("is_whole")
        uses = self.pieces.groupBy("key", "source", "row", "size", "epoch").agg(
            spans, is_whole
        )
        part = array_join(_span_texts(col("doc.text"), col("spans")), "")
        text = when(col("is_whole"), col("doc.text")).otherwise(part)
        return unwrap_documents(self._with_documents(uses), {"text": text})

    def blocks(self) -> DataFrame:
        """The mix as training blocks: `shard`, `slot`, `source`, `epoch`, `length` and `passages`.

        `passages` are the texts, one per document, that make up the block. Only the block that
        ends an epoch or a source's quota is shorter than the others.
        """
        place = ["offset", "shard", "slot", "epoch", "length"]
        spans = collect_list(struct("start", "words", *place))
        uses = self._with_documents(
            self.pieces.groupBy("key", "source").agg(spans.alias("spans"))
        )
        texts = _span_texts(col("doc.text"), col("spans"))
        filled = zip_with(
            "spans", texts, lambda span, text: span.withField("text", text)
        )
        in_order = sort_array(collect_list(struct("offset", "text")))
        return (
            uses.select("source", inline(filled))
            .groupBy("shard", "slot", "source", "epoch", "length")
            .agg(in_order["text"].alias("passages"))
        )

    def _with_documents(self, uses: DataFrame) -> DataFrame:
        docs = wrap_documents(self.docs).select(
            struct("key", "doc.source").alias("origin"), "doc"
        )
        single = top_per_group(docs, ["origin"], ["origin"], 1)
        return uses.withColumn("origin", struct("key", "source")).join(single, "origin")


def _span_texts(text: Column, spans: Column) -> Column:
    """The text of each span of `words` from word `start`, with the white space after each word."""

    def cut(words: Column) -> Column:
        def span_text(span: Column) -> Column:
            own = F.slice(
                words, span["start"].cast("int") + 1, span["words"].cast("int")
            )
            return array_join(own, "")

        return transform(spans, span_text)

    # As the argument of a lambda, the words are found once rather than once for each span.
    words = regexp_extract_all(text, lit(rf"{WORD_PATTERN}\s*"), 0)
    return transform(array(words), cut)[0]
