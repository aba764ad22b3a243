"""The class models against Kneser-Ney probabilities worked out one letter at a time, on made-up words."""

import collections
import math
import random

import pytest

from riskloom.llm import toxicity
from riskloom.llm.toxicity import CLASS_DISCOUNT, END, ORDER, SHARED_DISCOUNT, START


def spelt(word):
    letters = START * (ORDER - 1) + word + END
    return [(letters[at:at + ORDER - 1], letters[at + ORDER - 1]) for at in range(len(word) + 1)]


def letter_by_letter(texts):
    """The log ratio of a word, from {class: [texts]}."""
    counts = {label: collections.Counter(pair for text in each for word in text.lower().split() for pair in spelt(word))
              for label, each in texts.items()}
    levels = [set(counts[0]) | set(counts[1])]
    continuations = []
    for _ in range(ORDER - 1):
        continuations.append(collections.Counter((context[1:], letter) for context, letter in levels[-1]))
        levels.append(set(continuations[-1]))

    def shared(context, letter):
        counted = continuations[ORDER - 2 - len(context)]
        after = [n for (before, _), n in counted.items() if before == context]
        lower = shared(context[1:], letter) if context else 1 / (len(after) + 1)
        return (max(counted[context, letter] - SHARED_DISCOUNT, 0) + SHARED_DISCOUNT * len(after) * lower) / sum(after)

    def probability(label, context, letter):
        after = [n for (before, _), n in counts[label].items() if before == context]
        freed = CLASS_DISCOUNT * len(after) / sum(after) if after else 1.0
        seen = (context, letter) in levels[0]
        own = max(counts[label][context, letter] - CLASS_DISCOUNT, 0) / sum(after) if after else 0.0
        return own + freed * shared(context[1:], letter) if seen else freed

    return lambda word: sum(math.log(probability(1, *pair) / probability(0, *pair)) for pair in spelt(word))


def test_log_ratios_and_whole_text_difference(spark):
    rng = random.Random(6)

    def text(letters):
        return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 6))) for _ in range(12))

    texts = {1: [text("abz") for _ in range(8)], 0: [text("abc") for _ in range(8)]}
    rows = [(each, label, False) for label, every in texts.items() for each in every] + [("ab", 0, True), ("zz", 1, True), (None, 1, False)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int, calibrate boolean"))
    expected = letter_by_letter(texts)
    words = sorted({word for every in texts.values() for each in every for word in each.split()} | {"zzzz", "q", "abq", "cabz"})
    ratios, lengths = model.log_ratios(words)
    assert ratios.tolist() == pytest.approx([expected(word) for word in words], abs=1e-4)
    assert lengths.tolist() == [len(word) + 1 for word in words]
    # Repeated words count each time in the difference over the whole text.
    long = "zzb abc abc " * 5000
    difference = (expected("zzb") + 2 * expected("abc")) / 12
    assert model.features([long], toxicity.WordMemo())[0, -2] == pytest.approx(difference, abs=1e-4)
