"""Quality rules that compare a document's make-up with that of its language. Built-in functions only.

A document is reduced to two histograms: its characters by class, and its words by the most common words of a
language plus one bin for all others. Prose lies close to its language on both. Menus, shouting, symbol noise and
keyword lists do not.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from lendmart.llm.tasks import text_or_empty
from lendmart.operators.skew import broadcast_if_small, build_skew_safe_join
from lendmart.runtime import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = r"#*$%&|<>"

# Small or caseless letters, capitals, digits and the punctuation of sentences. In a histogram, white space comes
# before these classes and all other characters after them.
CHARACTER_CLASSES = (
    r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r""".,;:?'"()\-""",
)

REFERENCE_SCHEMA = "lang string, character_shares array<double>, common_words array<string>, word_shares array<double>"

# Up to so many references are written into the plan. More are joined, with the same results.
INLINED_REFERENCES = 64

# The bits that hold any place in an array.
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Distances are Jensen-Shannon distances in bits, from 0 for equal histograms to 1 for disjoint ones."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.30
    max_word_distance: float = 0.24


def _language(docs: DataFrame) -> Column:
    return text_or_empty("lang") if "lang" in docs.columns else F.lit("")


def _with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row.

    They pass through a one-row generator, since the optimizer would otherwise copy their expressions into later
    filters and into lambdas, where they would be computed for every element.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once. Lambdas read such an array faster than one stored in a row."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _with_character_counts(rows: DataFrame) -> DataFrame:
    """Add the text's ``length``, the count of each class of ``characters``, and the ``others`` that are in none.

    Classes are counted by taking them out. Blanks and a-z go first, which leaves little for the slower patterns.
    """
    blanks = F.octet_length("text") - F.octet_length(F.replace("text", F.lit(" ")))
    rows = _with_columns_evaluated_once(
        rows,
        length=F.length("text"),
        blanks=blanks,
        rest0=F.regexp_replace("text", "[a-z ]+", ""),
    )
    classes = (WHITE_SPACE, *CHARACTER_CLASSES)
    for step, members in enumerate(classes):
        rows = _with_columns_evaluated_once(
            rows,
            **{f"rest{step + 1}": F.regexp_replace(f"rest{step}", f"[{members}]+", "")},
        )
    left = [F.length(f"rest{step}") for step in range(len(classes) + 1)]
    white_space = F.col("blanks") + left[0] - left[1]
    later = (before - after for before, after in pairwise([*left[2:], F.lit(0)]))
    counts = F.array(white_space, F.col("length") - white_space - left[2], *later)
    return _with_columns_evaluated_once(
        rows, characters=counts, others=F.col(f"rest{len(classes)}")
    )


def _normalise_counts(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda count: count / total)


def fit_references(
    docs: DataFrame, common_words: int = 24, min_words: int = 1000
) -> DataFrame:
    """A stored table of REFERENCES: one for each language that has ``min_words`` words, however rare it is.

    A reference holds the shares of each character class, and of each common word followed by that of all other words,
    counted over all the language's documents. A null or absent ``lang`` is one language.
    The references describe what is usual, so if a language is largely junk, fit them on a trusted corpus.
    """
    rows = docs.select(_language(docs).alias("lang"), text_or_empty().alias("text"))
    classes = F.array(
        *(
            F.sum(F.col("characters")[index])
            for index in range(len(CHARACTER_CLASSES) + 2)
        )
    )
    totals = (
        _with_character_counts(rows)
        .groupBy("lang")
        .agg(F.sum("length").alias("length"), classes.alias("characters"))
    )

    counts = (
        rows.select("lang", F.explode(_split_words(F.col("text"))).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    sizes = (
        counts.groupBy("lang")
        .agg(F.sum("count").alias("words"))
        .filter(F.col("words") >= max(min_words, 1))
    )
    ranked = counts.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("lang").orderBy(F.desc("count"), "word")
        ),
    )
    in_order = F.sort_array(F.collect_list(F.struct("rank", "word", "count")))
    leading = ranked.filter(F.col("rank") <= max(common_words, 1)).groupBy("lang")
    common = leading.agg(F.slice(in_order, 1, common_words).alias("common"))

    others = F.aggregate(
        "common.count", F.col("words"), lambda left, count: left - count
    )
    references = (
        sizes.join(totals, "lang")
        .join(common, "lang")
        .select(
            "lang",
            _normalise_counts(F.col("characters"), F.col("length")).alias(
                "character_shares"
            ),
            F.col("common.word").alias("common_words"),
            _normalise_counts(
                F.array_append("common.count", others), F.col("words")
            ).alias("word_shares"),
        )
    )
    return materialize(references)


def js_distance(counts: Column, total: Column, shares: Column) -> Column:
    """The Jensen-Shannon distance of a histogram from reference shares, less what sampling alone would explain.

    A sample of n items from the reference itself is expected to diverge by (bins - 1) / (8 n ln 2) bits. Without
    that allowance short documents would look odd just for being short.
    """

    def divergence(count, q):
        p = count / F.greatest(total, F.lit(1))
        return (
            sum(
                F.when(side > 0, side * F.log2(2 * side / (p + q))).otherwise(0.0)
                for side in (p, q)
            )
            / 2
        )

    bits = F.aggregate(
        F.zip_with(counts, shares, divergence),
        F.lit(0.0),
        lambda so_far, term: so_far + term,
    )
    chance = (F.size(shares) - 1) / (8 * math.log(2) * F.greatest(total, F.lit(1)))
    return F.sqrt(F.greatest(bits - chance, F.lit(0.0)))


def _trigram_keys(words: Column) -> Column:
    """For each three-word window, a hash of it followed by its place."""

    def keys(hashes, seconds):
        def key(third, place):
            mixed = (
                hashes[place]
                .bitwiseXOR(F.shiftright(seconds[place], 1))
                .bitwiseXOR(third)
            )
            return F.shiftleft(mixed, _POSITION_BITS).bitwiseOR(place)

        return F.transform(_slice_from(hashes, 2), key)

    hashed = F.transform(words, lambda word: F.crc32(word))
    return _let(
        hashed,
        lambda hashes: _let(
            _slice_from(hashes, 1), lambda seconds: keys(hashes, seconds)
        ),
    )


def _slice_from(values: Column, place: int) -> Column:
    return F.slice(values, place + 1, F.size(values))


def _count_repeated_words(words: Column, sorted_keys: Column) -> Column:
    """How many words lie in three-word windows that occur more than once.

    Only windows that share a hash with another one are spelled out and compared.
    """

    def if_same_hash(one, other):
        return F.when(
            one.bitwiseXOR(other) < 2**_POSITION_BITS, F.array(one, other)
        ).otherwise(F.array())

    def spelled_out(key):
        place = key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *(words[place + step] for step in range(3))).alias("text"),
            place.alias("at"),
        )

    def covered(windows):
        def with_equal_predecessor(window, index):
            previous = F.get(windows, index - 1)
            places = F.array(
                *(each["at"] + step for each in (previous, window) for step in range(3))
            )
            return F.when(window["text"] == previous["text"], places).otherwise(
                F.array()
            )

        return F.array_distinct(F.flatten(F.transform(windows, with_equal_predecessor)))

    suspects = F.array_distinct(
        F.flatten(F.zip_with(sorted_keys, _slice_from(sorted_keys, 1), if_same_hash))
    )
    return F.size(_let(F.sort_array(F.transform(suspects, spelled_out)), covered)).cast(
        "long"
    )


def _with_base_counts(rows: DataFrame, vocabulary: list[str] | None) -> DataFrame:
    """Add the base counts, and as ``common`` the words, each between two blanks; only a ``vocabulary``'s if given."""

    def of_words(words):
        listed = (
            words
            if vocabulary is None
            else F.filter(words, lambda word: word.isin(vocabulary))
        )
        common = _pad_with_spaces(F.array_join(listed, "  "))
        return F.struct(
            words.alias("words"),
            _trigram_keys(words).alias("keys"),
            common.alias("common"),
        )

    rows = _with_columns_evaluated_once(
        rows, split=_let(_split_words(F.col("text")), of_words)
    )
    rows = _with_columns_evaluated_once(rows, sorted_keys=F.sort_array("split.keys"))
    lines = F.filter(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""
    )
    return _with_columns_evaluated_once(
        rows,
        n_words=F.size("split.words").cast("long"),
        word_chars=(F.col("length") - F.col("characters")[0]).cast("long"),
        n_symbols=F.length(F.regexp_replace("others", f"[^{SYMBOLS}]+", "")).cast(
            "long"
        ),
        n_dup_lines=_let(
            lines, lambda filled: F.size(filled) - F.size(F.array_distinct(filled))
        ).cast("long"),
        n_repeat_words=_count_repeated_words(
            F.col("split.words"), F.col("sorted_keys")
        ),
        common=F.col("split.common"),
    )


def _pad_with_spaces(text: Column) -> Column:
    return F.concat(F.lit(" "), text, F.lit(" "))


def _word_histogram(reference: Column) -> Column:
    """Each common word is counted by taking it out. The most common go first, which leaves little to search."""

    def take_out(so_far, word):
        def counted(rest):
            taken = (
                F.octet_length(so_far["rest"]) - F.octet_length(rest)
            ) / F.octet_length(_pad_with_spaces(word))
            return F.struct(
                rest.alias("rest"),
                F.concat(so_far["counts"], F.array(taken)).alias("counts"),
            )

        return _let(F.replace(so_far["rest"], _pad_with_spaces(word)), counted)

    def with_others(done):
        others = F.aggregate(
            done["counts"],
            F.col("n_words").cast("double"),
            lambda left, count: left - count,
        )
        return F.concat(done["counts"], F.array(others))

    start = F.struct(
        F.col("common").alias("rest"), F.array().cast("array<double>").alias("counts")
    )
    return F.aggregate(reference["common_words"], start, take_out, with_others)


def _fit(reference: Column, rules: QualityRules) -> Column:
    """The document's distances from a reference, led by how far the worse of them exceeds its limit."""

    def graded(distances):
        excess = F.greatest(
            distances[0] - rules.max_character_distance,
            distances[1] - rules.max_word_distance,
        )
        return F.struct(
            excess.alias("excess"),
            reference["lang"].alias("lang"),
            distances.alias("distances"),
        )

    characters = js_distance(
        F.col("characters"), F.col("length"), reference["character_shares"]
    )
    words = js_distance(
        _word_histogram(reference), F.col("n_words"), reference["word_shares"]
    )
    return _let(F.array(characters, words), graded)


def _needs_nearest_reference(own_fit: Column) -> Column:
    """Whether the document is too far from its own reference, or has neither a reference nor a language."""
    return F.coalesce(own_fit["excess"] > 0, F.col("lang") == "")


def _with_quality_metrics(
    docs: DataFrame, vocabulary: list[str] | None, rules: QualityRules
) -> DataFrame:
    rows = docs.select(
        "doc_id",
        F.struct("*").alias("row"),
        _language(docs).alias("lang"),
        text_or_empty().alias("text"),
    )
    n_words = F.col("n_words")
    failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    return _with_base_counts(_with_character_counts(rows), vocabulary).withColumn(
        "base_failed", failed
    )


def _match_references_inline(
    docs: DataFrame, references: Sequence[Row], rules: QualityRules
) -> DataFrame:
    known = F.array(
        *(
            F.struct(*map(F.lit, reference)).cast(f"struct<{REFERENCE_SCHEMA}>")
            for reference in references
        )
    )
    known = known.cast(f"array<struct<{REFERENCE_SCHEMA}>>")

    def closest(candidates):
        return F.array_min(
            F.transform(candidates, lambda reference: _fit(reference, rules))
        )

    own = closest(F.filter(known, lambda reference: reference["lang"] == F.col("lang")))
    best = _let(
        own,
        lambda fit: F.when(_needs_nearest_reference(fit), closest(known)).otherwise(
            fit
        ),
    )
    vocabulary = sorted(
        {word for reference in references for word in reference.common_words}
    )
    return _with_columns_evaluated_once(
        _with_quality_metrics(docs, vocabulary, rules),
        fit=F.when(~F.col("base_failed"), best),
    )


def _match_references_by_join(
    docs: DataFrame, references: DataFrame, rules: QualityRules
) -> DataFrame:
    """Each row meets its own reference, and each distinct text that seeks the closest one meets them all."""
    known = references.select("lang", F.struct("*").alias("reference"))
    rows = build_skew_safe_join(known, "lang", "left")(
        _with_quality_metrics(docs, None, rules)
    )
    passed = ~F.col("base_failed")
    fit = _fit(F.col("reference"), rules)
    rows = _with_columns_evaluated_once(
        rows,
        own=F.when(passed & F.col("reference").isNotNull(), fit),
        digest=F.sha2("text", 256),
    )
    seeking = passed & _needs_nearest_reference(F.col("own"))
    texts = materialize(
        rows.filter(seeking)
        .select("digest", "characters", "length", "n_words", "common")
        .distinct()
    )
    pairs = texts.crossJoin(broadcast_if_small(known.select("reference")))
    closest = materialize(pairs.groupBy("digest").agg(F.min(fit).alias("closest")))
    rows = build_skew_safe_join(closest, "digest", "left")(rows)
    return rows.withColumn(
        "fit", F.when(seeking, F.col("closest")).otherwise(F.col("own"))
    )


def _with_keep_flag(
    docs: DataFrame, references: DataFrame | None, rules: QualityRules
) -> DataFrame:
    references = fit_references(docs) if references is None else references
    references = references.select(
        "lang", "character_shares", "common_words", "word_shares"
    )
    if len(first := references.take(INLINED_REFERENCES + 1)) <= INLINED_REFERENCES:
        rows = _match_references_inline(docs, first, rules)
    else:
        rows = _match_references_by_join(docs, references, rules)
    return rows.withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("fit.excess", F.lit(0.0)) <= 0)
    )


def assess_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """The measures and the verdict of every row. References are fitted on ``docs`` unless they are given.

    - ``n_words`` between ASCII white space, their ``word_chars``, and ``n_symbols`` out of ``#*$%&|<>``;
    - ``n_dup_lines`` that hold a word and equal an earlier line;
    - ``n_repeat_words`` in three-word windows that occur more than once;
    - ``base_failed`` if the text is too short for histograms to mean much, or mostly repeats itself;
    - ``character_distance`` and ``word_distance`` from ``reference_lang``, and whether the row is ``kept``.

    A document whose ``lang`` is null or wrong is judged by the closest reference. The distances are null if the base
    rules fail it, and also if it names a language that has no reference, in which case those rules decide. Null and
    empty texts have no words and fail. Each row is judged alone, so null ids and repeated rows are no special case.
    """
    return _with_keep_flag(docs, references, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.col("fit.lang").alias("reference_lang"),
        F.col("fit.distances")[0].alias("character_distance"),
        F.col("fit.distances")[1].alias("word_distance"),
    )


def drop_low_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """The rows that :func:`assess` keeps, with all their columns. With few languages they are not shuffled."""
    return _with_keep_flag(docs, references, rules).filter("kept").select("row.*")
