"""Finding benchmark items in documents with SimHash, in native functions only.

1. Windows with as many words as some item slide over a document, word by word. A window's fingerprint has the
   bits that most of its words' hashes have (Charikar, 2002), and costs two lookups in running counts.
2. Fingerprints within `radius` bits of each other differ in at most `radius // blocks` bits in one of their blocks.
   Indexing all such variants of each item's blocks thus finds every window within the radius (Norouzi et al., 2012).
3. A candidate is a match if the weighted Jaccard similarity of its shingles and the item's reaches `threshold`.
   Each occurrence counts, and a shingle weighs the less the more items have it, as the wording of a template does.

No shingle weighs more than one that no item has, so a window fails step 3 unless at least `threshold` of its
shingles occur somewhere in the benchmark. Stretches without such a window are skipped, which changes no result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    shiftrightunsigned,
    sort_array,
    struct,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from linkloom.errors import InputError
from linkloom.llm.documents import corpus_job, document_key, join_on_document_key
from linkloom.operators.frames import constant_array
from linkloom.operators.skew import (
    broadcast_if_small,
    first_per_group,
    get_shuffle_partitions,
    skew_join,
)
from linkloom.sources.scratch import materialize

MAX_BROADCAST_ENTRIES = 4_000_000

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class MatchConfig:
    """The settings of the three steps. With a large benchmark, longer shingles let more of the corpus be skipped."""

    shingle_words: int = 3
    threshold: float = 0.5
    radius: int = 13
    blocks: int = 7

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and self.shingle_words > 0
            and self.radius >= 0
            and 0 < self.blocks <= 64
        ):
            raise InputError(f"impossible settings: {self}")


@corpus_job
def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig | None = None
) -> DataFrame:
    """The best window of each document for each item (`item_id`, `text`) that it holds.

    Returns `key`, `doc_id`, `item_id`, the window's `first_word` (from 0) and `n_words`, the Hamming `distance` and
    the `similarity`. Of equally good windows the earliest counts. Words are runs of letters, marks and digits, so
    case, punctuation and spacing do not matter. A text shorter than the longest item is filled up with blanks that
    match nothing. Null and empty texts hold nothing, and an item with fewer words than a shingle is found nowhere.
    Repeated rows of either table give one match.
    """
    matching = matching or MatchConfig()
    worded = benchmark.select("item_id", _words("text").alias("words")).where(
        F.size("words") >= matching.shingle_words
    )
    named = materialize(
        worded.select("item_id", xxhash64("words").alias("passage"), "words")
    )
    items = named.select("passage", "words").dropDuplicates(["passage"])
    # A benchmark of n words has fewer than sqrt(2 n) different sizes.
    items_by_size = dict(items.groupBy(F.size("words")).count().collect())
    sizes = sorted(items_by_size) or [matching.shingle_words]
    scanner = _WindowScanner(matching, sizes, items, sum(items_by_size.values()))

    item_words = materialize(scanner.word_rows(items))
    stretches = materialize(scanner.stretches(docs))
    words = materialize(scanner.word_rows(stretches.select("passage", "words")))
    candidates = materialize(
        match_fingerprints(
            scanner.windows(stretches, words), scanner.whole(item_words), matching
        )
    )

    matches = _with_similarity(candidates, words, item_words, matching).where(
        col("similarity") >= matching.threshold
    )
    placed = matches.join(stretches.drop("words"), "passage").withColumn(
        "first_word", expr("origin + start")
    )
    best = first_per_group(placed, ["key", "item"], "-similarity, first_word")
    ids = named.select(col("passage").alias("item"), "item_id").distinct()
    return skew_join(best, ids, "item").select(
        "key",
        "key.doc_id",
        "item_id",
        "first_word",
        "n_words",
        "distance",
        "similarity",
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig | None = None
) -> DataFrame:
    """Per row: `doc_id`, whether it is `contaminated`, by `n_items`, and its best match, else null or 0."""
    matches = find_benchmark_items(docs, benchmark, matching).drop("doc_id")
    best = first_per_group(
        matches,
        ["key"],
        "-similarity, first_word, item_id",
        count("*").alias("n_items"),
    )
    return skew_join(
        docs.select(document_key().alias("key")), best, "key", "left"
    ).selectExpr(
        "key.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(similarity, 0) AS similarity",
        "item_id",
        "first_word",
        "n_words",
        "distance",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig | None = None
) -> DataFrame:
    """The rows that hold no item of the benchmark."""
    contaminated = materialize(
        find_benchmark_items(docs, benchmark, matching).select("key").distinct()
    )
    return join_on_document_key(docs, contaminated, "left_anti").select("row.*")


def match_fingerprints(
    windows: DataFrame, items: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Each window with each `item` that has its `n_words` and a `fingerprint` at a `distance` within the radius."""
    blocks = [range(block, 64, matching.blocks) for block in range(matching.blocks)]
    variants = [
        {"mask": _bit_mask(block), "flips": _bit_mask(flipped)}
        for block in blocks
        for n_flips in range(matching.radius // matching.blocks + 1)
        for flipped in combinations(block, n_flips)
    ]
    index = materialize(
        items.select(
            "*", inline(constant_array(variants, "struct<mask: long, flips: long>"))
        ).selectExpr(
            "xxhash64(n_words, mask, (fingerprint ^ flips) & mask) AS block",
            "item",
            "fingerprint AS item_fingerprint",
        )
    )
    probes = windows.select(
        "*", explode(constant_array(map(_bit_mask, blocks), "long")).alias("mask")
    ).selectExpr(
        *windows.columns, "xxhash64(n_words, mask, fingerprint & mask) AS block"
    )
    return (
        probes.join(broadcast_if_small(index, MAX_BROADCAST_ENTRIES), "block")
        .withColumn("distance", expr("bit_count(fingerprint ^ item_fingerprint)"))
        .where(col("distance") <= matching.radius)
        .drop("block", "fingerprint", "item_fingerprint")
        .distinct()
    )


class _WindowScanner:
    """Cuts and fingerprints the windows for one benchmark.

    The 64 running counts of a passage are packed into `width` numbers, each with a counter every `width` bits, so
    that one addition serves several bits of the fingerprint.
    """

    def __init__(
        self, matching: MatchConfig, sizes: list[int], items: DataFrame, n_items: int
    ):
        self.matching = matching
        self.sizes = sizes
        self.n_items = n_items
        # A stretch is at most three times as long as the longest item, and the two top bits of a counter stay free.
        self.width = 16 if 3 * sizes[-1] < 1 << 14 else 32
        self.counter_ones = _bit_mask(range(0, 64, self.width))
        shingles = self._shingles(items, "passage").where(
            col("place") <= F.size("words") - matching.shingle_words
        )
        lexicon = shingles.groupBy("shingle").agg(
            count_distinct("passage").alias("holders")
        )
        self.lexicon = broadcast_if_small(materialize(lexicon), MAX_BROADCAST_ENTRIES)

    def stretches(self, docs: DataFrame) -> DataFrame:
        """Passages in which the windows that start at the first `n_starts` words may match an item."""
        texts = docs.select("doc_id", "text")
        starts = materialize(self._possible_starts(texts))
        suspects = join_on_document_key(
            texts, materialize(starts.select("key").distinct()), "left_semi"
        )
        spans = starts.groupBy("key").agg(
            collect_list(struct("origin", "n_starts")).alias("spans")
        )
        distinct = suspects.dropDuplicates(["key"]).join(spans, "key")
        worded = distinct.select("key", "spans", _words("row.text").alias("words"))
        blanks = array_repeat(
            lit(None).cast("string"), self.sizes[-1] - F.size("words")
        )
        padded = worded.withColumn("words", concat("words", blanks))
        return padded.select("key", "words", inline("spans")).withColumns(
            {
                "words": F.slice(
                    "words", col("origin") + 1, col("n_starts") + self.sizes[-1] - 1
                ),
                "passage": monotonically_increasing_id(),
            }
        )

    def word_rows(self, passages: DataFrame) -> DataFrame:
        """For each word of a passage, and its end: the `hash`, and the `shingle` from there with its `weight`."""
        ended = passages.withColumn(
            "words", array_append("words", lit(None).cast("string"))
        )
        is_whole = col("place") + self.matching.shingle_words < F.size("words")
        words = (
            self._shingles(ended, "passage")
            .withColumn("is_whole", is_whole)
            .drop("words")
        )
        weight = when(
            col("is_whole"),
            ceil(1000 * log1p(self.n_items / coalesce("holders", lit(1)))),
        )
        return skew_join(words, self.lexicon, "shingle", "left").select(
            "passage",
            "place",
            xxhash64("word").alias("hash"),
            "shingle",
            weight.alias("weight"),
        )

    def windows(self, stretches: DataFrame, words: DataFrame) -> DataFrame:
        """The fingerprint of each item-sized window of the stretches."""
        return self._fingerprints(
            self._running_counts(words)
            .join(stretches.select("passage", "n_starts"), "passage")
            .selectExpr(
                "passage", "counts", "explode(sequence(0, n_starts - 1)) AS start"
            )
            .select("*", explode(constant_array(self.sizes, "int")).alias("n_words"))
            .where("start + n_words < size(counts)")
        )

    def whole(self, words: DataFrame) -> DataFrame:
        """The fingerprint of each item."""
        spans = self._running_counts(words).selectExpr(
            "*", "0 AS start", "size(counts) - 1 AS n_words"
        )
        return self._fingerprints(spans).withColumnRenamed("passage", "item")

    def _running_counts(self, words: DataFrame) -> DataFrame:
        """Per passage, the `counts` of each bit in the hashes before each place."""
        earlier = (
            Window.partitionBy("passage")
            .orderBy("place")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        lanes = (
            shiftrightunsigned("hash", lane).bitwiseAND(self.counter_ones)
            for lane in range(self.width)
        )
        counts = struct(
            *(coalesce(F.sum(lane).over(earlier), lit(0)) for lane in lanes)
        )
        return (
            words.repartition(get_shuffle_partitions(words), "passage")
            .select("passage", "place", counts.alias("counts"))
            .groupBy("passage")
            .agg(
                expr("sort_array(collect_list(struct(place, counts))).counts AS counts")
            )
        )

    def _shingles(self, passages: DataFrame, name: str) -> DataFrame:
        exploded = passages.select(
            name, "words", posexplode_outer("words").alias("place", "word")
        )
        following = (
            get("words", col("place") + ahead)
            for ahead in range(1, self.matching.shingle_words)
        )
        return exploded.withColumn("shingle", xxhash64("word", *following))

    def _possible_starts(self, texts: DataFrame) -> DataFrame:
        """Ranges of places that cover the start of every window with enough of the benchmark's shingles."""
        worded = texts.select(
            document_key().alias("key"), _words("text").alias("words")
        )
        known = (
            self._shingles(worded, "key")
            .select("key", "place", "shingle")
            .join(self.lexicon, "shingle", "left_semi")
        )
        share = Fraction(self.matching.threshold).limit_denominator(1_000_000)
        spans = (size - self.matching.shingle_words + 1 for size in self.sizes)
        demands = [{"span": span, "needed": math.ceil(share * span)} for span in spans]
        return (
            known.groupBy("key")
            .agg(sort_array(collect_set("place")).alias("hits"))
            .where(F.size("hits") >= demands[0]["needed"])
            .select("key", "hits", posexplode("hits").alias("number", "hit"))
            .select(
                "*", inline(constant_array(demands, "struct<span: int, needed: int>"))
            )
            # The windows whose first hit is this one, and that reach as far as the last hit that they need.
            .withColumn("last_needed", expr("get(hits, number + needed - 1)"))
            .where("last_needed - hit < span")
            .groupBy("key", expr(f"hit DIV {self.sizes[-1]}"))
            .agg(
                expr(
                    "min(greatest(last_needed - span + 1, get(hits, number - 1) + 1, 0)) AS origin"
                ),
                F.max("hit").alias("last_start"),
            )
            .selectExpr("key", "origin", "last_start - origin + 1 AS n_starts")
        )

    def _fingerprints(self, windows: DataFrame) -> DataFrame:
        """Adding `bias` sets a counter's second highest bit exactly if it counts more than half of the words.

        The operands are fetched in a step of their own, which keeps the generated code small enough to be compiled.
        """
        flag = self.width - 2
        ones = f"{self.counter_ones}L"
        bias = f"({(1 << flag) - 1} - shiftright(n_words, 1)) * {ones} AS bias"
        bits = " | ".join(
            f"shiftleft(shiftright(after.col{lane + 1} - before.col{lane + 1} + bias, {flag}) & {ones}, {lane})"
            for lane in range(self.width)
        )
        operands = windows.selectExpr(
            "*", "counts[start] AS before", "counts[start + n_words] AS after", bias
        )
        return operands.selectExpr(
            "passage", "start", "n_words", f"coalesce({bits}, 0) AS fingerprint"
        )


def _with_similarity(
    candidates: DataFrame,
    words: DataFrame,
    item_words: DataFrame,
    matching: MatchConfig,
) -> DataFrame:
    """Add each candidate's weighted Jaccard `similarity`.

    As an item's window slides along a stretch, each shingle enters it once and leaves it once. Running sums of
    these changes give the weight and the overlap of all windows, at a cost that is linear in the stretch.
    """
    pair = ["passage", "item", "n_words"]
    of_items = item_words.where("weight IS NOT NULL").withColumnRenamed(
        "passage", "item"
    )
    paired = skew_join(
        candidates.select(pair).distinct(), words.where("weight IS NOT NULL"), "passage"
    )
    changes = (
        skew_join(
            paired,
            of_items.groupBy("item", "shingle").count(),
            ["item", "shingle"],
            "left",
        )
        .repartition(get_shuffle_partitions(words), *pair)
        .selectExpr(
            "*",
            f"stack(2, place - n_words + {matching.shingle_words}, 1, place + 1, -1) AS (start, change)",
        )
    )
    turns = (
        Window.partitionBy(*pair, "shingle")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    held = F.sum("change").over(turns)
    wanted = zeroifnull("count")
    matched = least(held, wanted) - least(held - col("change"), wanted)
    so_far = Window.partitionBy(*pair).orderBy("start")
    sums = (
        changes.withColumn("matched", matched)
        .groupBy(*pair, "start")
        .agg(
            expr("sum(weight * change) AS own"), expr("sum(weight * matched) AS shared")
        )
        .withColumns({name: F.sum(name).over(so_far) for name in ("own", "shared")})
    )
    totals = of_items.groupBy("item").agg(F.sum("weight").alias("total"))
    weighed = skew_join(sums.join(candidates, [*pair, "start"]), totals, "item")
    return weighed.selectExpr(
        *candidates.columns, "shared / (own + total - shared) AS similarity"
    )


def _words(text: str) -> Column:
    # Upper case, unlike lower case, also makes "ß" equal to "SS".
    return regexp_extract_all(upper(text), lit(_WORD_PATTERN), 0)


def _bit_mask(bits: range | tuple[int, ...]) -> int:
    """The signed 64-bit number with these bits."""
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)
