"""Plain Python reference implementations of the operators, not optimised for speed."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction
from functools import cache
from itertools import combinations

START, END, UNKNOWN = " start", " end", " unknown"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def windows(items: list, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def smallest_reached(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = lowercase_words(text)
    return set(windows(tokens, min(width, len(tokens)))) if tokens else set()


def jaccard_components(rows: list[tuple], width: int, threshold: float) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    min_similarity = Fraction(str(threshold))
    pairs = combinations(
        [
            (doc_id, shingle_set)
            for doc_id, shingle_set in shingle_sets
            if shingle_set and doc_id is not None
        ],
        2,
    )
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if not a.isdisjoint(b) and len(a & b) >= min_similarity * len(a | b)
    ]
    components = smallest_reached((doc_id for doc_id, _ in rows), edges)
    return [
        (doc_id, len(shingle_set), components[doc_id])
        for doc_id, shingle_set in shingle_sets
    ]


def words_after_passage_dedup(rows: list[tuple], width: int) -> list[list[str]]:
    first_doc_id = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for window in windows(words(text), width):
            first_doc_id.setdefault(window, doc_id)
    remaining_words = []
    for doc_id, text in rows:
        tokens = words(text)
        starts = [
            i
            for i, window in enumerate(windows(tokens, width))
            if doc_id is not None and first_doc_id[window] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        remaining_words.append(
            [word for i, word in enumerate(tokens) if i not in removed_positions]
        )
    return remaining_words


def text_statistics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(windows(tokens, 3))
    repeated_positions = {
        i + offset
        for i, window in enumerate(windows(tokens, 3))
        if trigram_counts[window] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def best_fit_bin_sizes(lengths: Iterable[int], capacity: int) -> list[int]:
    """Return the used capacity of each bin after best-fit decreasing packing, in ascending order."""
    bins = []
    for length in sorted(lengths, reverse=True):
        candidates = [i for i, used in enumerate(bins) if used + length <= capacity]
        if candidates:
            bins[max(candidates, key=bins.__getitem__)] += length
        else:
            bins.append(length)
    return sorted(bins)


class ReferenceKatzModel:
    """Katz back-off model implemented with the standard recursion over in-memory n-gram counts."""

    def __init__(self, texts: Iterable[str | None], order: int, cutoff: int = 5):
        self.order = order
        self.following = defaultdict(Counter)
        for text in texts:
            for ngram in self.grams(text):
                for start in range(order):
                    self.following[ngram[start:-1]][ngram[-1]] += 1
        self.count_of_counts = defaultdict(Counter)
        for context, counts in self.following.items():
            self.count_of_counts[len(context)].update(counts.values())
        self.cutoff, self.normalisers = cutoff, cache(self._normalisers)

    def grams(self, text: str | None) -> list[tuple]:
        return windows(
            [START] * (self.order - 1) + lowercase_words(text) + [END], self.order
        )

    def discounted(self, context: tuple, count: int) -> float:
        n = self.count_of_counts[len(context)]
        cutoff_correction = (self.cutoff + 1) * n[self.cutoff + 1] / n[1] if n[1] else 1
        if count > self.cutoff or cutoff_correction >= 1:
            return count
        discount = (
            (count + 1) * n[count + 1] / n[count] / count - cutoff_correction
        ) / (1 - cutoff_correction)
        return count * discount if 0 < discount < 1 else count

    def _normalisers(self, context: tuple) -> tuple[float, float]:
        counts = self.following[context]
        discounted_total = sum(
            self.discounted(context, count) for count in counts.values()
        )
        total = counts.total() + (discounted_total == counts.total())
        lower_order_mass = (
            sum(self.probability(context[1:], token) for token in counts)
            if context
            else 0
        )
        return total, (1 - discounted_total / total) / (1 - lower_order_mass)

    def probability(self, context: tuple, token: str) -> float:
        total, backoff_weight = self.normalisers(context)
        if count := self.following[context][token]:
            return self.discounted(context, count) / total
        return (
            backoff_weight * self.probability(context[1:], token)
            if context
            else backoff_weight
        )

    def scores(self, text: str | None) -> tuple[int, int, float, float]:
        """Return the token count, in-vocabulary token count, add-one unigram score and Katz score."""
        ngrams = self.grams(text)
        unigrams = self.following[()]
        counts = [unigrams[ngram[-1]] for ngram in ngrams]
        unigram_score = sum(
            math.log10((count + 1) / (unigrams.total() + len(unigrams) + 1))
            for count in counts
        )
        score = sum(
            math.log10(self.probability(ngram[:-1], ngram[-1])) for ngram in ngrams
        )
        return len(ngrams), sum(map(bool, counts)), unigram_score, score
