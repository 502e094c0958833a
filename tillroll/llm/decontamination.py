"""Detect training documents that are contaminated with benchmark text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import DOCUMENT_KEY, exclude_documents
from tillroll.llm.phrase_index import PhraseIndex
from tillroll.llm.tasks import workspace
from tillroll.session import keep

# Count the words in the union of the sorted spans: each span adds only the part past the maximum end so far.
_COVERED_WORDS_SQL = """aggregate(
    sort_array(collect_set(struct(start, end))),
    named_struct('words', 0L, 'reached', 0L),
    (so_far, span) -> named_struct(
        'words', so_far.words + greatest(span.end - greatest(span.start, so_far.reached), 0),
        'reached', greatest(so_far.reached, span.end))
).words"""


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Return each row's document key, `n_words`, `n_hit`, sorted matching `items` and `contaminated` flag.

    A word is a hit if it is part of a match for `window` consecutive words of a benchmark item (`item_id`, `text`),
    or for the whole of a shorter item. A match may have up to `slop` intervening words. A document is contaminated
    if it has at least one hit and hits make up at least `percent` percent of its words.

    Null texts have no words, and an empty benchmark yields no hits. Rows with null or duplicate ids are evaluated like
    any other. An item with a null id produces hits but is omitted from `items`. Other columns are ignored.
    """
    with workspace(docs.sparkSession) as save:
        index = PhraseIndex.build(docs, save)
        matches = index.search(benchmark, window, slop, save).groupBy("segment", "slot")
        item_ids = F.sort_array(F.collect_set(F.col("item_id").cast("string")))
        hits = matches.agg(
            F.expr(_COVERED_WORDS_SQL).alias("n_hit"), item_ids.alias("items")
        )
        doc_stats = (
            index.documents()
            .join(hits, ["segment", "slot"], "left")
            .selectExpr(
                *DOCUMENT_KEY,
                "n_words",
                "coalesce(n_hit, 0) AS n_hit",
                "coalesce(items, array()) AS items",
            )
        )
        meets_threshold = 100 * F.col("n_hit") >= percent * F.col("n_words")
        return keep(
            doc_stats.withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that `measure_contamination` flags as contaminated, preserving all columns."""
    return exclude_documents(
        docs, measure_contamination(docs, benchmark, **options).filter("contaminated")
    )
