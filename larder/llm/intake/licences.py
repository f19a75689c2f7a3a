"""Detect licences using the Dice coefficient between sets of word bigrams.

Templates are compared with each sentence, each paragraph, the full text and each run of
consecutive licence-like sentences. The scan uses only built-in Spark functions, so it needs no
Python UDF, join or shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    array_min,
    array_position,
    array_union,
    col,
    concat,
    element_at,
    exists,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from larder.frames import create_local_df
from larder.functions.text import string_literal
from larder.llm.intake.licence_templates import TEMPLATES, Template
from larder.llm.support.columns import sanitize_text, unique_column_name

WORD = r"[\p{L}\p{N}]+"
SENTENCE_BREAK = r"[\n.!?](?:(?<=\n)|\s)"
# A line containing only whitespace and comment markers.
PARAGRAPH_BREAK = r"\n[ \t\r#*/;-]*\n"
# The copyright holder varies between copies and is not part of the licence.
COPYRIGHT_HOLDER = r"copyright ?(?:\(c\)|©|\d{4})[^.\n]*"

_TEMPLATE_TYPE = "array<struct<licence string, bigrams array<string>>>"
_RUNS_TYPE = "array<struct<start int, bigrams array<string>>>"
_SPANS_TYPE = (
    "array<struct<by_weight double, length int, start int, "
    "match struct<by_dice double, by_shared int, licence string>>>"
)


def scan_licences(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add columns for the licences detected in the full `text` of each document.

    Case, punctuation, copyright holders and the spelling of "licence" are ignored. A passage
    matches its most similar template if their Dice coefficient is at least `min_dice`. Ties are
    broken by most shared bigrams, then by licence name. When sentence runs overlap, the one with
    the highest product of shared bigram count and Dice coefficient is kept, so that a fragment of
    one licence is not misclassified as another. The added columns are:

    - `licence_matches`: structs of `licence`, `dice` and `shared_bigrams`, one per detected
      licence, best match first.
    - `licence` and `dice`: the values from the best match, or null if there is none.

    Null or empty texts and templates of fewer than two words never match. All rows, including
    duplicates, are preserved, and existing columns with the output names are overwritten. An empty
    input produces an empty result.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    template_bigrams = _template_bigrams(documents.sparkSession, templates)
    vocabulary = sorted(
        {bigram for _, bigrams in template_bigrams for bigram in bigrams}
    )
    temp_col = unique_column_name("passages", documents)
    # Each step is wrapped in a single-element explode so that Catalyst evaluates it only once.
    steps = (
        _normalise_text("text"),
        _passage_words(col(temp_col)),
        _passage_bigrams(col(temp_col)),
        _filter_candidate_passages(temp_col, vocabulary, min_dice),
        _find_best_matches(col(temp_col), template_bigrams, min_dice),
        _deduplicate_by_licence(col(temp_col)),
    )
    scanned_df = documents
    for step in steps:
        scanned_df = scanned_df.withColumn(temp_col, explode(array(step)))
    best = get(temp_col, 0)
    output_cols = {
        "licence": best["licence"],
        "dice": best["dice"],
        "licence_matches": col(temp_col),
    }
    return scanned_df.withColumns(output_cols).drop(temp_col)


def _normalise_text(text_col: str) -> Column:
    normalised = replace(lower(sanitize_text(text_col)), lit("licenc"), lit("licens"))
    return regexp_replace(normalised, COPYRIGHT_HOLDER, "")


def _bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, size(words))
    return array_distinct(
        transform(next_words, lambda word, idx: concat(words[idx], lit(" "), word))
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def _passage_words(text: Column) -> Column:
    """Tokenize each sentence or line in order, followed by the paragraphs and the full text."""

    def tokenize_passages(sentences: Column) -> Column:
        longer_passages = array_except(
            array_append(split(text, PARAGRAPH_BREAK), text), sentences
        )
        return transform(
            concat(sentences, longer_passages),
            lambda passage, idx: struct(
                _words(passage).alias("words"),
                (idx < size(sentences)).alias("is_sentence"),
            ),
        )

    passages = _evaluate_once(split(text, SENTENCE_BREAK), tokenize_passages)
    return F.filter(passages, lambda passage: size(passage.words) > 0)


def _passage_bigrams(passages: Column) -> Column:
    """Build each passage's bigrams and `link`, the bigram joining a sentence to the previous one."""

    def build_bigram_struct(passage: Column, idx: Column) -> Column:
        prev_word = element_at(get(passages, idx - 1).words, -1)
        link = when(passage.is_sentence, concat(prev_word, lit(" "), passage.words[0]))
        return struct(
            _bigrams(passage.words).alias("bigrams"),
            link.alias("link"),
            passage.is_sentence.alias("is_sentence"),
        )

    return transform(passages, build_bigram_struct)


def _min_overlap_ratio(min_dice: float) -> float:
    """Return the fraction of a passage's bigrams a matching template must share, minus epsilon."""
    return min_dice / (2 - min_dice) - 1e-9


def _filter_candidate_passages(
    passages_col: str, vocabulary: Sequence[str], min_dice: float
) -> Column:
    """Keep passages with enough bigrams in the template vocabulary to possibly reach `min_dice`."""
    in_list = ", ".join(map(string_literal, vocabulary)) or "NULL"
    count_sql = f"size(filter(array_append(one.bigrams, one.link), bigram -> bigram IN ({in_list})))"
    min_overlap = _min_overlap_ratio(min_dice)
    return expr(
        f"filter({passages_col}, one -> {count_sql} > {min_overlap!r}D * size(one.bigrams))"
    )


def _find_best_matches(
    passages: Column, template_bigrams: Sequence, min_dice: float
) -> Column:
    templates = _build_templates_literal(template_bigrams)
    max_template_size = max(
        (len(bigrams) for _, bigrams in template_bigrams), default=0
    )

    def compute_dice(n_shared: Column, left: Column, right: Column) -> Column:
        return 2 * n_shared / (size(left) + size(right))

    def find_best_match(bigrams: Column) -> Column:
        def could_match(template: Column) -> Column:
            max_shared = least(size(bigrams), size(template.bigrams))
            return compute_dice(max_shared, bigrams, template.bigrams) >= min_dice

        def build_sort_key(template: Column) -> Column:
            n_shared = size(array_intersect(bigrams, template.bigrams))
            return struct(
                (-compute_dice(n_shared, bigrams, template.bigrams)).alias("by_dice"),
                (-n_shared).alias("by_shared"),
                template.licence.alias("licence"),
            )

        candidates = transform(F.filter(templates, could_match), build_sort_key)
        return array_min(F.filter(candidates, lambda match: -match.by_dice >= min_dice))

    def within_size_limit(bigrams: Column) -> Column:
        return size(bigrams) * _min_overlap_ratio(min_dice) <= max_template_size

    sentences = F.filter(passages, lambda passage: passage.is_sentence)
    span_matches = _drop_overlapping_spans(
        _match_sentence_spans(sentences, find_best_match, within_size_limit)
    )["match"]
    passage_matches = transform(
        passages, lambda passage: find_best_match(passage.bigrams)
    )
    return transform(
        sort_array(
            array_union(
                F.filter(passage_matches, lambda match: match.isNotNull()), span_matches
            )
        ),
        lambda match: struct(
            match.licence.alias("licence"),
            (-match.by_dice).alias("dice"),
            (-match.by_shared).alias("shared_bigrams"),
        ),
    )


def _match_sentence_spans(
    sentences: Column, find_best_match: Callable, within_size_limit: Callable
) -> Column:
    """Return the span and best match of each sentence run that matches a template.

    A run starts at every sentence and is extended until it is too large to match any template.
    """

    def merge_sentence(state: Column, sentence: Column) -> Column:
        def build_run(start: Column, bigrams: Column) -> Column:
            return struct(start.alias("start"), bigrams.alias("bigrams"))

        def extend_run(run: Column) -> Column:
            new_bigrams = array_append(sentence.bigrams, sentence.link)
            return build_run(run.start, array_union(run.bigrams, new_bigrams))

        def prune_runs(runs: Column) -> Column:
            # Each run is a superset of the previous one, so equal sizes imply identical bigrams.
            def is_distinct(run: Column, idx: Column) -> Column:
                return (idx == 0) | (
                    size(run.bigrams) > size(get(runs, idx - 1).bigrams)
                )

            return F.filter(
                runs,
                lambda run, idx: within_size_limit(run.bigrams) & is_distinct(run, idx),
            )

        def build_span(run: Column, match: Column) -> Column:
            return struct(
                (-match.by_dice * match.by_shared).alias("by_weight"),
                (state.place - run.start + 1).alias("length"),
                run.start.alias("start"),
                match.alias("match"),
            )

        def build_next_state(runs: Column) -> Column:
            spans = zip_with(
                runs,
                transform(runs, lambda run: find_best_match(run.bigrams)),
                build_span,
            )
            matched_spans = concat(
                state.spans, F.filter(spans, lambda span: span.match.isNotNull())
            )
            return struct(state.place + 1, runs, matched_spans)

        new_runs = array(build_run(state.place, sentence.bigrams))
        return _evaluate_once(
            _evaluate_once(
                concat(new_runs, transform(state.runs, extend_run)), prune_runs
            ),
            build_next_state,
        )

    state_type = f"struct<place int, runs {_RUNS_TYPE}, spans {_SPANS_TYPE}>"
    initial_state = struct(lit(0), array(), array()).cast(state_type)
    return aggregate(
        sentences, initial_state, merge_sentence, lambda state: state.spans
    )


def _drop_overlapping_spans(spans: Column) -> Column:
    def append_if_disjoint(acc: Column, span: Column) -> Column:
        def overlaps(other: Column) -> Column:
            stop = least(span.start + span.length, other.start + other.length)
            return greatest(span.start, other.start) < stop

        return when(exists(acc, overlaps), acc).otherwise(array_append(acc, span))

    return aggregate(sort_array(spans), array().cast(_SPANS_TYPE), append_if_disjoint)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once however often `func` references it."""
    return transform(array(value), func)[0]


def _deduplicate_by_licence(matches: Column) -> Column:
    def is_first_occurrence(match: Column, idx: Column) -> Column:
        return array_position(matches["licence"], match.licence) == idx + 1

    return F.filter(matches, is_first_occurrence)


def _template_bigrams(spark: SparkSession, templates: Sequence[Template]) -> list:
    """Collect each template's licence and bigrams, using the same expressions as for documents."""
    templates_df = create_local_df(spark, templates, "licence string, text string")
    bigrams_df = templates_df.select(
        "licence", _bigrams(_words(_normalise_text("text"))).alias("bigrams")
    )
    return [row for row in bigrams_df.collect() if row.bigrams]


def _build_templates_literal(
    template_bigrams: Sequence[tuple[str, list[str]]],
) -> Column:
    structs = (
        f"struct({string_literal(licence)}, array({', '.join(map(string_literal, bigrams))}))"
        for licence, bigrams in template_bigrams
    )
    return expr(f"array({', '.join(structs)})").cast(_TEMPLATE_TYPE)
