"""License scans against a word-by-word search, on texts made up for the test around real license texts."""

import random
import re

from riskloom.llm.license_scan import license_scan
from riskloom.llm.license_texts import PHRASES, TEXTS

DOCS = "doc_id long, text string, label string, template long"


def phrase_places(text):
    """(number of words, starts, labels) of phrases that stand word for word in a text."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
    hits = [(at, label) for at in range(len(words)) for phrase, label in PHRASES.items()
            if words[at:at + len(phrase.split())] == phrase.split()]
    return len(words), sorted(at for at, _ in hits), ",".join(sorted({label for _, label in hits}))


def test_phrases_equal_a_word_by_word_search(spark):
    rng = random.Random(4)
    parts = ["mit", "MIT", "license", "License.", "general", "public", "apache", "é", "İlicense", "-", "\n", "2"]
    texts = [None, "", "license", "mit", "general public", "mit license " * 3000,
             *(" ".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(300))]
    rows = [(at % 250 or None, text, "own", 7) for at, text in enumerate(texts)] + [(5, "MIT License", "own", 7)] * 2
    found = license_scan(spark.createDataFrame(rows, DOCS).repartition(3)).collect()
    got = [(row["doc_id"], row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["base_labels"]) for row in found]
    expected = []
    for doc_id, text, *_ in rows:
        n_words, places, labels = phrase_places(text)
        expected.append((doc_id, n_words, len(places), places[0] if places else None, places[-1] if places else None, labels))
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert license_scan(spark.createDataFrame([], DOCS)).count() == 0


def test_texts_are_found_whole_or_slightly_changed(spark):
    filler = " ".join(f"word{at}" for at in range(50))
    rows = []
    for at, (label, text) in enumerate(TEXTS):
        words = text.split()
        changed = [word for place, word in enumerate(words) if place % 40 != 20]  # drops a word of each forty
        rows += [(3 * at, f"{filler} {text} {filler}", label, 0), (3 * at + 1, " ".join(changed), label, 0),
                 (3 * at + 2, " ".join(words[:len(words) // 4]), "", 0)]
    found = {row["doc_id"]: row for row in license_scan(spark.createDataFrame(rows, DOCS)).collect()}
    for doc_id, _, label, _ in rows:
        labels = found[doc_id]["labels"].split(",")
        if label:
            assert label in labels and found[doc_id]["score"] >= 0.6
        elif doc_id < 15:
            assert found[doc_id]["labels"] == found[doc_id]["base_labels"]
    assert found[0]["score"] == 1
