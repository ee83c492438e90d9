"""Weighted lexicon with exception phrases, an Aho-Corasick matcher, and weight fitting."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np

from tillscope.llm.folding import fold

STEM_WILDCARD = "*"
# Smoothing added to every word count so that one match cannot dominate a very short text's score.
PRIOR_WORDS = 100
# The density (weight per word) at which a text scores 0.5, and the steepness of the curve there.
EVEN_DENSITY, STEEPNESS = 1 / 150, 3

# Common English insults, and phrases in which some of them are harmless.
INSULTS = (
    "asshole*, bastard*, bitch*, clown, cretin*, dimwit*, disgusting, dumbass*, fuck*, go to hell,"
    " idiot*, imbecile*, jerk, kill yourself, loser, losers, moron*, pathetic, piece of shit, scum,"
    " scumbag*, shut up, stupid, trash, worthless"
).split(", ")
INSULT_EXCEPTIONS = (
    "bastard file, bastard sword, circus clown, clown fish, idiot proof, jerk chicken, knee jerk,"
    " loser bracket, pathetic fallacy, pond scum, shut up shop, soap scum, take out the trash,"
    " trash bag, trash bin, trash can"
).split(", ")


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases; a term that ends in ``*`` matches any word suffix.

    Matches contained in one of the ``exceptions`` are ignored. If several terms match the same
    word, their weights are summed.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not all(0 <= weight < np.inf for weight in self.weights.values()):
            raise ValueError("weights must be finite and not negative")


ENGLISH_LEXICON = Lexicon(dict.fromkeys(INSULTS, 1.0), tuple(INSULT_EXCEPTIONS))


class LexiconMatcher:
    """Counts all lexicon terms in a single pass over folded (normalized) text."""

    def __init__(self, lexicon: Lexicon, table: np.ndarray):
        """Build the automaton from terms folded with ``table``, keeping the first of any duplicates."""
        self.weights = np.array(list(lexicon.weights.values()), float)
        self._automaton = ahocorasick.Automaton()
        terms = [*lexicon.exceptions, *lexicon.weights]
        term_indices = [*[None] * len(lexicon.exceptions), *range(len(lexicon.weights))]
        for term_index, term, folded in zip(term_indices, terms, fold(table, terms)):
            pattern = folded.rstrip() if term.endswith(STEM_WILDCARD) else folded
            if pattern.strip() and pattern not in self._automaton:
                self._automaton.add_word(pattern, (term_index, len(pattern)))
        self._automaton.make_automaton()

    def counts(self, folded: str) -> Counter[int]:
        """Count matches outside exception phrases, keyed by the term's index in the lexicon."""
        matches = list(self._automaton.iter(folded)) if len(self._automaton) else []
        matches.sort(key=lambda match: (match[0], match[1][0] is None), reverse=True)
        counts, exception_start = Counter(), len(folded)
        for end, (term_index, length) in matches:
            if term_index is None:
                exception_start = min(exception_start, end - length)
            elif end - length < exception_start:
                counts[term_index] += 1
        return counts


def padded_length(folded: str) -> int:
    """Return the smoothed word count used as the denominator of match density."""
    return folded.count(" ") - 1 + PRIOR_WORDS


def density_to_score(density: np.ndarray) -> np.ndarray:
    """Convert density (weight per word) to a score between 0 and 1."""
    odds = (density / EVEN_DENSITY) ** STEEPNESS
    return odds / (1 + odds)


def fit_weights(
    text_indices: np.ndarray,
    term_indices: np.ndarray,
    densities: np.ndarray,
    labels: np.ndarray,
    prior: np.ndarray,
    penalty: np.ndarray,
    num_steps: int = 300,
) -> np.ndarray:
    """Fit non-negative term weights to toxicity ``labels``, regularized towards ``prior``.

    The first three arrays form a sparse text-by-term density matrix in coordinate (COO) format.
    The loss is cross-entropy plus L1 and L2 terms on the deviation from ``prior``, scaled by
    ``penalty``. As a result, words that merely co-occur with a more general term gain no weight.
    """
    weights = np.maximum(prior, 0.1)
    grad_sq_sum = np.zeros(len(prior))
    for _ in range(num_steps):
        density = (
            np.bincount(text_indices, densities * weights[term_indices], len(labels))
            + EVEN_DENSITY / 10
        )
        density_gradient = (density_to_score(density) - labels) * STEEPNESS / density
        gradient = np.bincount(
            term_indices, densities * density_gradient[text_indices], len(prior)
        )
        grad_sq_sum += gradient**2 + penalty**2
        learning_rate = 0.5 / np.sqrt(grad_sq_sum)
        delta = weights - learning_rate * gradient - prior
        delta = np.sign(delta) * np.maximum(np.abs(delta) - learning_rate * penalty, 0)
        weights = np.maximum(prior + delta / (1 + learning_rate * penalty), 0)
    return weights
