"""Filter overlap, spelling variants and repeated passages against brute force, on small invented rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from metascope.llm import filter_audit, repeated_passages, spelling_variants

WORD = r"[^\x20\x09-\x0D]+"
#: More columns than the operators need, with names that they use inside.
DOCUMENTS = "doc_id long, text string, lang string, part string, failed string, words string, word string, key string, text_key string, found string, first string, n string"
LOWER = {code: code + 32 for code in range(65, 91)}


def frame(spark, texts: list[tuple], parts: int = 3):
    rows = [(doc_id, text, lang, *"abcdefghi") for doc_id, text, lang in texts]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(parts)


def audit_by_simulation(documents: list[tuple], labels: dict[int, tuple]) -> dict:
    """(part, order, step) -> all counts, by running every order on every document."""
    earliest: dict[str, int] = {}
    for doc_id, text, _ in documents:
        if doc_id is not None:
            earliest[text or ""] = min(doc_id, earliest.get(text or "", doc_id))
    fails = []
    for doc_id, text, lang in documents:
        text = text or ""
        words = re.findall(WORD, text)
        own = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": doc_id is not None and doc_id > earliest[text],
        }
        fails.append((lang or "", {f for f, failed in own.items() if failed}, *labels.get(doc_id, (0, 0))))
    result = {}
    for part in {f[0] for f in fails}:
        mine, shapley = [f for f in fails if f[0] == part], Counter()
        for order in map("".join, permutations("ABCDE")):
            for step, one in enumerate(order, 1):
                gone = [f for f in mine if one in f[1] and not f[1] & set(order[: step - 1])]
                shapley[one] += len(gone)
                result[part, order, step] = [
                    sum(not f[1] & set(order[:step]) for f in mine), len(gone), sum(one in f[1] for f in mine) - len(gone),
                    sum(f[1] == {one} for f in mine), sum(f[2] == 1 for f in gone), sum(f[3] == 1 for f in gone),
                ]
        for order, step in [key[1:] for key in result if key[0] == part]:
            result[part, order, step].append(shapley[order[step - 1]])
    return result


def test_filter_audit_matches_simulation(spark):
    rng = random.Random(1)
    texts = [None, "", "One $ two", "ONE", "a b " * 150, " ".join(map(str, range(200))), " ".join(map(str, range(199))) + "\t\n", "#" + "word" * 50_000]
    texts += [" ".join(rng.choices(["Aa", "b", "#", "c", "d", *map(str, range(rng.choice([5, 500])))], k=rng.choice([3, 250]))) for _ in range(40)]
    documents = [(i, rng.choice(texts), rng.choice(["en", "fr", None, ""])) for i in range(300)]
    documents += [documents[5], (None, "ONE", "en"), (None, "ONE", "en")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 300, 2)}
    known = spark.createDataFrame([(i, *own, "x") for i, own in labels.items()] + [(None, 1, 1, "x")], "doc_id long, quality int, toxic int, part string")
    found = filter_audit.audit_filters(filter_audit.document_failures(frame(spark, documents), known), "ABCDE").collect()
    expected = audit_by_simulation(documents, labels)
    counts = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {(row["part"], row["filter_order"], row["step"]): [row[c] for c in counts] for row in found} == expected
    assert len(found) == len(expected)
    nothing = filter_audit.document_failures(frame(spark, documents).limit(0), known.limit(0))
    assert filter_audit.audit_filters(nothing, "ABCDE").count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and (a[same:] == b[same + 1 :] or len(a) == len(b) and a[same + 1 :] == b[same + 1 :])


def variants_by_brute_force(counts: dict[str, int]) -> dict[str, tuple]:
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    result = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        result[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return result


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abé", k=rng.randint(4, 7))) for _ in range(90)]
    words += ["aaaaa", "aaaaaa", "aaaaaaa", "z" * 3000, "z" * 3001, "÷×÷×÷"]
    used = [word for word in words for _ in range(rng.choice([1, 2, 3, 4, 9, 30, 100]))]
    rng.shuffle(used)
    texts = [rng.choice([" ", "1", "\n", "ā"]).join(word.upper() if word.isascii() else word for word in used[k : k + 50]) for k in range(0, len(used), 50)]
    texts = [(i, text, None) for i, text in enumerate([*texts, None, "", "abcd"])]
    runs = spelling_variants.letter_runs(frame(spark, texts))
    expected = Counter(run.translate(LOWER) for _, text, _ in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    assert Counter(row["run"] for row in runs.collect()) == expected
    found = spelling_variants.spelling_variants(runs.withColumnRenamed("run", "word")).collect()
    model = variants_by_brute_force({word: n for word, n in expected.items() if n >= 3 and len(word) >= 5})
    assert {row["word"]: tuple(row[c] for c in ("form", "root", "n", "n_near", "form_n")) for row in found} == model
    assert len(found) == len(model)
    assert sum(own[0] is not None for own in model.values()) > 5
    assert spelling_variants.spelling_variants(runs.limit(0).withColumnRenamed("run", "word")).count() == 0


def test_neighbouring_forms_meet_once():
    symbols, rng = 3, random.Random(4)
    words = [np.array([rng.choice([1, 2, 5, 9]) for _ in range(rng.randint(1, 4))]) for _ in range(60)]
    own, keys, owners = spelling_variants.neighbour_keys(np.concatenate(words), np.array([len(word) for word in words]), symbols)
    reduced = ["".join(str(x) for x in spelling_variants.mix(word.astype(np.uint64)) % np.uint64(symbols)) for word in words]
    handed = [Counter(keys[owners == k].tolist()) for k in range(len(words))]
    for i, a in enumerate(reduced):
        assert max(handed[i].values()) == 1
        for j, b in enumerate(reduced):
            assert (own[i] == own[j]) == (a == b)
            assert handed[i][own[j]] + handed[j][own[i]] == one_edit(a, b)


def repeats_by_brute_force(documents: list[tuple], width: int) -> Counter:
    """(doc_id, number of words, kept text) of each row."""
    earliest: dict[tuple, int] = {}
    for doc_id, text, _ in documents:
        words = re.findall(WORD, text or "")
        for k in range(len(words) - width + 1 if doc_id is not None else 0):
            window = tuple(words[k : k + width])
            earliest[window] = min(doc_id, earliest.get(window, doc_id))
    result = Counter()
    for doc_id, text, _ in documents:
        words = re.findall(WORD, text or "")
        gone = {k + j for k in range(len(words) - width + 1) if doc_id is not None and earliest[tuple(words[k : k + width])] < doc_id for j in range(width)}
        result[doc_id, len(words), " ".join(word for k, word in enumerate(words) if k not in gone)] += 1
    return result


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages_match_brute_force(spark, seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdé", k=3)) for _ in range(300)]
    passages = [rng.choices(words, k=k) for k in (49, 50, 51, 80, 400)]
    documents = []
    for i in range(150):
        text = rng.choices(words, k=rng.choice([0, 5, 60, 200]))
        for _ in range(rng.choice([0, 1, 2])):
            passage = list(rng.choice(passages))
            if rng.random() < 0.3:
                passage[rng.randrange(len(passage))] = "changed"
            start, end = (0, len(passage)) if rng.random() < 0.5 else sorted(rng.sample(range(len(passage)), 2))
            at = rng.randint(0, len(text))
            text[at:at] = passage[start:end]
        documents.append((i, rng.choice([" ", "\r\n", "\t "]).join(text), "en"))
    documents += [(i, text, lang) for i, (_, text, lang) in zip(range(200, 220), documents, strict=False)]
    documents += [documents[7], (7, documents[8][1], "en"), (None, documents[9][1], "en"), (None, " ".join(passages[4]), None), (500, None, None)]
    documents += [(i, "la " * n, None) for i, n in ((300, 49), (301, 5000), (302, 50), (303, 70))] + [(304, "x" * 200_000, None)]
    found = repeated_passages.cut_repeats(frame(spark, documents)).collect()
    assert Counter((row["doc_id"], row["n_words"], row["kept"]) for row in found) == repeats_by_brute_force(documents, 50)
    for row in found:
        edges = [edge for passage in row["passages"] for edge in (passage["first"], passage["last"])]
        assert edges == sorted(edges) and all(b - a >= 49 for a, b in zip(edges[::2], edges[1::2], strict=True))
    assert defaultdict(int, {row["doc_id"]: len(row["passages"]) for row in found})[302] == 1
    assert repeated_passages.cut_repeats(frame(spark, documents).limit(0)).count() == 0
