"""Finding licence notices in texts by ordered signature rules.

All work is done by built-in functions. A rule is tried only on texts that hold its
keyword. Overlapping detections are resolved by containment: what lies inside another
detection is dropped, and of detections in the same place the first rule's stays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import free_name
from strata.llm.license_signatures import HINTS, Signature, signatures

#: Everything but digits, letters and characters beyond ASCII stands between words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Put before the first and after the last word of a match.
OPEN, CLOSE = "\x01", "\x02"
_FOUND = "array<struct<start:int,back:int,rank:int,label:string,confidence:double,phrase:boolean>>"


def _matches(words: Column, rule: Column) -> Column:
    """A rule's matches. ``start`` is the first word; ``back`` is less than 0 by the word
    after the last one, so that of matches with one start the longest sorts first."""
    pattern = F.concat(F.lit("(?<= )("), rule["pattern"], F.lit(")(?= )"))
    marked = F.split(F.trim(F.regexp_replace(words, pattern, F.lit(f"{OPEN}$1{CLOSE}"))), " ")

    def numbers(mark: str, add: int) -> Column:
        return F.array_compact(F.transform(marked, lambda word, i: F.when(F.contains(word, F.lit(mark)), i + add)))

    places = F.arrays_zip(numbers(OPEN, 0).alias("start"), numbers(CLOSE, 1).alias("stop"))
    return F.transform(
        places,
        lambda place: F.struct(
            place["start"].alias("start"), (-place["stop"]).alias("back"), rule["rank"], rule["label"], rule["confidence"], rule["phrase"]
        ),
    )


def _array(rules: Sequence[Signature]) -> Column:
    fields = ("rank", "label", "keyword", "pattern", "confidence", "phrase", "hinted")
    return F.array(*[F.struct(*[F.lit(getattr(rule, f)).alias(f) for f in fields]) for rule in rules])


def scan_licenses(df: DataFrame, rules: Sequence[Signature] | None = None, text: str = "text") -> DataFrame:
    """Add to each row, in place of ``text``, what ``rules`` find in the whole text:

    ``n_words``; ``detections``, an array ordered by place, with overlapping ones; ``labels``,
    those that remain after containment together with those of fixed phrases, distinct and
    sorted; ``score``, the highest confidence of what remains (0: nothing was found).
    NULL and empty texts have no words. Columns with these names are replaced.
    """
    rules = signatures() if rules is None else rules
    own_text, own_words, own_hinted, own_present, own_rest = (free_name(df, f"_{c}") for c in ("text", "words", "hinted", "present", "rest"))
    kept = df.withColumnRenamed(text, own_text).drop("n_words", "detections", "labels", "score")
    # Lower-casing beyond ASCII changes no word's borders.
    spaced = F.concat(F.lit(" "), F.lower(F.coalesce(own_text, F.lit(""))), F.lit(" "))
    kept = kept.withColumn(own_words, F.regexp_replace(spaced, BETWEEN_WORDS, " ")).drop(own_text)
    words = F.col(own_words)

    def present(some: Sequence[Signature]) -> Column:
        keywords = F.array(*[F.lit(k) for k in sorted({rule.keyword for rule in some})]).cast("array<string>")
        return F.filter(keywords, lambda k: F.contains(words, k))

    tried = F.filter(
        _array(rules), lambda rule: (F.col(own_hinted) | ~rule["hinted"]) & F.array_contains(F.col(own_present), rule["keyword"])
    )
    found = F.array_sort(F.flatten(F.transform(tried, lambda rule: _matches(words, rule))))
    hinted = F.lit(False)
    for hint in HINTS:
        hinted |= F.contains(words, F.lit(hint))
    kept = kept.select(
        *[c for c in kept.columns if c != own_words],
        own_words,
        F.greatest(F.length(own_words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) - 1, F.lit(0)).cast("long").alias("n_words"),
        hinted.alias(own_hinted),
        F.when(hinted, present(rules)).otherwise(present([rule for rule in rules if not rule.hinted])).alias(own_present),
    )
    kept = kept.withColumn(
        "detections", F.when(F.size(own_present) > 0, found.cast(_FOUND)).otherwise(F.array().cast(_FOUND))
    ).drop(own_words, own_hinted, own_present)

    def resolve(state: Column, one: Column) -> Column:
        """In order of place, a detection that ends no later than an earlier one lies in it."""
        outside = one["back"] < state["back"]
        labelled = F.array_union(state["labels"], F.array(one["label"]))
        return F.struct(
            F.least(state["back"], one["back"]).alias("back"),
            F.when(outside | one["phrase"], labelled).otherwise(state["labels"]).alias("labels"),
            F.when(outside, F.greatest(state["score"], one["confidence"])).otherwise(state["score"]).alias("score"),
        )

    start = F.struct(F.lit(0).alias("back"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))
    rest = F.aggregate("detections", start, resolve)
    return kept.withColumn(own_rest, rest).select(
        *kept.columns, F.array_sort(F.col(own_rest)["labels"]).alias("labels"), F.col(own_rest)["score"].alias("score")
    )
