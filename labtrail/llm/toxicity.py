"""Toxicity scores from a learned lexicon, tolerant of misspelling and aware of quotation.

Abusive terms are learned from labelled documents.  Levenshtein automata
intersected with the lexicon's trie find them in any spelling within a bound, and
a window around each hit tells speech about a term from abuse.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from labtrail.llm.automaton import Lexicon, Term
from labtrail.llm.labelled import fit_logistic, labelled_sample, logistic
from labtrail.llm.text import id_columns, text_or_empty, with_null_ids

# Labelled documents that a lexicon is learned from.
MAX_LABELLED = 20_000
MIN_STEM, MAX_STEM = 4, 10
WORD = re.compile(r"[^\W_]+")
# Spellings that a task counts before it passes the counts on.
COUNTED_AT_ONCE = 200_000

# Characters around a hit in which quotation is looked for, and what tells it.
WINDOW = 40
OPENING, CLOSING = "\"“„«‘", "\"”“»’"
REPORTING = (" word ", " term ", " insult", " called ", " said ", " saying ", " wrote ")
# What a quoted or reported term counts for, compared with one used directly.
QUOTED_WEIGHT = 0.25

# A misspelling never seen in labelled text is taken for the term with this
# probability, which weighs as much as two documents.
PRIOR, PRIOR_WEIGHT = 0.85, 2.0

# Evidence beyond this (a term that is right in 19 of 20 documents) says no more, so
# that documents full of terms don't set the scale for those with one.
ENOUGH = 3.0

# Characters that are matched at a time.
SLICE = 500_000


@dataclass
class ToxicityModel:
    """``weight[edits, term]`` is how surely a hit marks a toxic document; ``scale`` turns evidence into a score."""

    automaton: Lexicon | None
    weight: np.ndarray
    scale: np.ndarray

    def evidence(self, hits: list[tuple[int, int, bool]], length: int) -> tuple[float, float]:
        """What the hits say together, whole and for the length of the text.

        Every distinct term counts once.  Of quoted ones only the strongest
        counts, for less, however many are quoted.
        """
        direct = {(t, e) for t, e, quoted in hits if not quoted}
        total = -sum(np.log1p(-self.weight[e, t]) for t, e in direct)
        quoted = max((self.weight[e, t] for t, e, q in hits if q and (t, e) not in direct), default=0.0)
        total = min(total - np.log1p(-QUOTED_WEIGHT * quoted), ENOUGH)
        return total, total / np.log(length + 20)

    def score(self, found: list[list[tuple[int, int, bool]]], texts: list[str]) -> np.ndarray:
        x = np.array([self.evidence(h, len(t)) for h, t in zip(found, texts)]).reshape(-1, 2)
        return logistic(x, self.scale)


def is_quotation(text: str, start: int) -> bool:
    """Whether the word at ``start`` stands in quotation marks or is reported, judged by its surroundings."""
    before, after = text[max(0, start - WINDOW) : start], text[start : start + WINDOW]
    if any(cue in before for cue in REPORTING):
        return True
    return any(before.count(o) % 2 == 1 and c in after if o == c else before.rfind(o) > before.rfind(c) and c in after for o, c in zip(OPENING, CLOSING))


def find_terms(automaton: Lexicon, texts: list[str]) -> list[list[tuple[int, int, bool]]]:
    """For each text its hits as (term, edits, quoted)."""
    found: list[list[tuple[int, int, bool]]] = [[] for _ in texts]
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) < SLICE):
            size += len(texts[last]) + 1
            last += 1
        lowered = [t.lower() for t in texts[first:last]]
        starts = np.cumsum([0] + [len(t) + 1 for t in lowered])
        joined = "\n".join(lowered)
        at, terms, edits = automaton.match(joined)
        for pos, term, edit, k in zip(at.tolist(), terms.tolist(), edits.tolist(), np.searchsorted(starts, at, "right") - 1):
            found[first + k].append((term, edit, is_quotation(lowered[k], pos - int(starts[k]))))
        first = last
    return found


def spellings(text: str) -> set[str]:
    """The stems of every word of the text, and every whole word with a full stop behind it.

    Words shorter than a stem only count as a whole.
    """
    words = set(WORD.findall(text.lower()))
    return {w[:n] for w in words for n in range(MIN_STEM, min(len(w), MAX_STEM) + 1)} | {w + "." for w in words}


def count_spellings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many documents, and how many toxic ones, have each spelling; a spelling may come in several rows."""
    toxic: Counter[str] = Counter()
    every: Counter[str] = Counter()

    def counts() -> pd.DataFrame:
        return pd.DataFrame({"term": list(every), "toxic": [toxic[t] for t in every], "all": list(every.values())})

    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            found = spellings(text)
            every.update(found)
            if label:
                toxic.update(found)
            if len(every) >= COUNTED_AT_ONCE:
                yield counts()
                toxic.clear()
                every.clear()
    if every:
        yield counts()


def learn_lexicon(sample: DataFrame) -> list[Term]:
    """Words and stems that mark toxic documents of the sample (``text``, ``label``; texts are distinct).

    A term needs five toxic documents and a clear majority of all documents that
    have it.  Of the spellings of one term, the longest that still covers nine
    tenths of the shortest one's documents is taken.  Common terms come first, and
    one is taken only while five toxic documents that have it hold fewer than three
    taken terms: that leaves out words that versions of a toxic text share by chance.
    """
    counts = (
        sample.mapInPandas(count_spellings, "term string, toxic long, all long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all"))
        .where("toxic >= 5 and toxic >= 0.6 * (`all` + 2)")
        .select("term", "toxic")
        .collect()
    )
    toxic = {r["term"]: r["toxic"] for r in sorted(counts, key=lambda r: (-r["toxic"], r["term"]))}
    # The most common spelling with one more character.
    longer: dict[str, str] = {}
    for text in toxic:
        longer.setdefault(text[:-1], text)
    terms: dict[Term, int] = {}
    for text in toxic:
        if text.endswith(".") and len(text) <= MIN_STEM:
            terms[Term(text[:-1])] = toxic[text]
        if text.endswith(".") or text[:-1] in toxic:
            continue
        while True:
            further = longer.get(text, ".")
            if further.endswith(".") or toxic[further] < 0.9 * toxic[text]:
                break
            text = further
        whole = toxic.get(text + ".", 0) >= 0.9 * toxic[text]
        terms[Term(text, stem=not whole)] = toxic[text]
    ordered = sorted(terms, key=lambda t: (-terms[t], t.text))
    number = {t.text if t.stem else t.text + ".": k for k, t in enumerate(ordered)}

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = ([number[s] for s in spellings(t) if s in number] for t in batch["text"])
            yield pd.DataFrame({"found": [np.array(f, "<i4").tobytes() for f in found]})

    # One row for each of the sample's toxic documents: the numbers of its terms.
    rows = sample.where("label = 1").mapInPandas(find, "found binary").collect() if terms else []
    found = [np.frombuffer(r["found"], "<i4") for r in rows]
    term_of = np.concatenate([np.zeros(0, "<i4"), *found])
    by_term = np.argsort(term_of, kind="stable")
    document = np.repeat(np.arange(len(found)), [len(f) for f in found])[by_term]
    first = np.searchsorted(term_of[by_term], np.arange(len(ordered) + 1))
    taken: list[Term] = []
    held = np.zeros(len(found), int)
    for k, term in enumerate(ordered):
        having = document[first[k] : first[k + 1]]
        if np.count_nonzero(held[having] < 3) >= 5:
            taken.append(term)
            held[having] += 1
    return taken


def fit_toxicity(docs: DataFrame, labels: DataFrame, target: str = "toxic", max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn the lexicon and the weight of each term from at most ``max_labelled`` labelled documents.

    ``labels`` holds only rows that may be learned from.  Without any, the model
    scores every text the same.  A text counts once, however many labelled copies it
    has; if they disagree, as most of them say.
    """
    sample = (
        labelled_sample(docs, labels, target, max_labelled)
        .groupBy("text")
        .agg((F.avg("label") >= 0.5).cast("int").alias("label"))
        .checkpoint()
    )
    terms = learn_lexicon(sample)
    automaton = Lexicon(terms) if terms else None

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = list(batch["text"])
            hits = find_terms(automaton, texts) if automaton else [[]] * len(texts)
            packed = [[[t, e, int(q)] for t, e, q in sorted(set(h))] for h in hits]
            yield pd.DataFrame({"label": batch["label"], "length": [len(t) for t in texts], "hits": packed})

    # One row for each of the sample's documents, so at most max_labelled rows.
    seen = sample.mapInPandas(find, "label int, length int, hits array<array<int>>").collect()
    toxic, rows = np.zeros((3, len(terms))), np.zeros((3, len(terms)))
    for label, _, hits in seen:
        # A misspelling says something only in documents without a term spelled right.
        exact = {(e, t) for t, e, _ in hits if e == 0}
        for at in exact or {(e, t) for t, e, _ in hits}:
            toxic[at] += label
            rows[at] += 1
    weight = (toxic + PRIOR * PRIOR_WEIGHT) / (rows + PRIOR_WEIGHT)
    model = ToxicityModel(automaton, weight, np.zeros(3))
    if seen:
        x = np.array([model.evidence([tuple(h) for h in hits], length) for _, length, hits in seen])
        model.scale = fit_logistic(x, np.array([label for label, *_ in seen]), ridge=0.1)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``terms`` (those found, sorted) of every document.

    Whole texts are read.  Null and empty texts have no hit and get the score of
    documents without any.  Repeated rows are scored alike.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = list(batch["text"])
            found = find_terms(model.automaton, texts) if model.automaton else [[]] * len(texts)
            names = [sorted({model.automaton.terms[t].text for t, _, _ in hits}) for hits in found]
            yield batch[["doc_id", "no_id"]].assign(score=model.score(found, texts), terms=names)

    texts = docs.select(*id_columns(id_col), text_or_empty(text_col).alias("text"))
    return with_null_ids(texts.mapInPandas(score, "doc_id long, no_id boolean, score double, terms array<string>"))


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """The score of a text column, for filtering rows in the pass that scores them."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = list(batch)
            found = find_terms(model.automaton, texts) if model.automaton else [[]] * len(texts)
            yield pd.Series(model.score(found, texts), dtype=float)

    return score(F.coalesce(text, F.lit("")))
