"""Lexicon-based sentiment scoring, with one general-purpose lexicon per language.

Reviews have no ratings to train on and their language labels are unreliable, so each text is scored with the
lexicon that has the most matches. `lexicons/<language>.toml` holds comma-separated terms, in which `*` matches
any suffix:

    common          frequent words used to detect the language
    praise          positive terms
    complaint       negative terms
    negations       words that negate a term within the next four words of the same clause
    denials         words or suffixes that negate the immediately preceding term
    contrasts       words that, like punctuation, end a clause
"""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from functools import cache
from importlib.resources import files

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Lexicon:
    """Sentiment terms for one language. If `spaced` is false, terms match without word boundaries."""

    common: str
    praise: str
    complaint: str
    negations: str = ""
    denials: str = ""
    contrasts: str = ""
    spaced: bool = True

    def evidence(self, text: Column) -> Column:
        """Count matches of this lexicon's terms in lowercase text, for language detection."""
        return F.regexp_count(
            text,
            F.lit(
                self._any_of(self.common, self.praise, self.complaint, self.negations)
            ),
        )

    def score(self, text: Column) -> Column:
        terms = self._any_of(self.praise, self.complaint)
        filler_word = rf"(?!{self._any_of(self.contrasts)})[\p{{L}}']+ "
        negation_prefix = (
            rf"(?:{self._any_of(self.negations)} (?:{filler_word}){{0,3}}?)"
        )
        phrases = F.regexp_extract_all(
            text, F.lit(f"{negation_prefix}?{terms}{self._denial}?"), 0
        )
        positive_terms = self._any_of(self.praise)
        negative_terms = self._any_of(self.complaint)

        def accumulate_polarity(acc: Column, phrase: Column) -> Column:
            # A lexicon entry that itself starts with a negation, such as "nie wieder", keeps its listed polarity.
            has_negative_term = phrase.rlike(
                rf"\A{negation_prefix}?{negative_terms}{self._denial}?\z"
            )
            is_positive = phrase.rlike(rf"\A{positive_terms}\z") | (
                has_negative_term & ~phrase.rlike(rf"\A{negative_terms}\z")
            )
            return F.array(acc[0] + F.when(is_positive, 1).otherwise(-1), acc[1] + 1)

        return F.aggregate(
            phrases,
            F.lit([0, 0]),
            accumulate_polarity,
            lambda acc: F.try_divide(acc[0], acc[1]),
        )

    @property
    def _denial(self) -> str:
        return f"(?:{' ' if self.spaced else ''}{self._any_of(self.denials)})"

    def _any_of(self, *term_lists: str) -> str:
        """Build a regex that matches any of the terms, trying the longest first."""
        terms = {
            " ".join(term.split())
            for term_list in term_lists
            for term in term_list.split(",")
        } - {""}
        pattern = (
            "|".join(sorted(terms, key=lambda term: (-len(term), term))).replace(
                "*", r"\p{L}*+"
            )
            or "(?!)"
        )
        if self.spaced:
            return rf"(?:(?<!\p{{L}})(?=\p{{L}})(?:{pattern})(?!\p{{L}}))"
        return rf"(?:(?=\P{{ASCII}})(?:{pattern}))"


@cache
def lexicons() -> list[Lexicon]:
    paths = sorted(
        files(__package__).joinpath("lexicons").iterdir(), key=lambda path: path.name
    )
    return [
        Lexicon(**tomllib.loads(path.read_text(encoding="utf-8"))) for path in paths
    ]


def score_sentiment(text: str) -> Column:
    """Score a text from -1 (entirely negative) to 1 (entirely positive); null if no sentiment terms match."""
    normalized = F.regexp_replace(
        F.translate(F.lower(F.expr(text)), "’", "'"), r"[\t  ]+", " "
    )

    def score_in_language(language_index: Column) -> Column:
        return F.coalesce(
            *(
                F.when(language_index == index, lexicon.score(normalized))
                for index, lexicon in enumerate(lexicons())
            )
        )

    language_scores = (
        F.array(lexicon.evidence(normalized), F.lit(index))
        for index, lexicon in enumerate(lexicons())
    )
    # Transform a single-element array so that Spark evaluates language detection only once.
    return F.transform(F.array(F.greatest(*language_scores)[1]), score_in_language)[0]
