"""Each corpus operator against brute force, a round trip or held-out accuracy, on small invented rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece

from metascope.llm import exact_dedup, jaccard_join, language_profiles, license_scan, merge_dropout, page_wrappers
from metascope.llm import pseudonyms, quality_rules, source_mixing, toxicity
from metascope.llm.components import connected_components

LOWER = {code: code + 32 for code in range(65, 91)}
LONG = "word" * 10_000 + " end"
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, set_id string, score string, labels string"


def invented_texts(seed: int = 3, size: int = 60) -> list[str | None]:
    """Made-up prose with copies, near-copies, repeated lines and odd cases."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeilnorst", k=rng.randint(2, 8))) for _ in range(400)]
    texts: list[str | None] = []
    for _ in range(size):
        own = rng.choices(words, k=rng.randint(5, 120))
        texts.append(" ".join(own))
        if rng.random() < 0.4:
            texts.append(" ".join(own))
        for _ in range(rng.choice([0, 0, 1, 4])):
            changed = list(own)
            changed[rng.randrange(len(own))] = rng.choice(words)
            texts.append(" ".join(changed).capitalize())
        if rng.random() < 0.2:
            texts.append("\n".join([" ".join(own[:9])] * 3))
    return [*texts, None, "", "  \n\t ", "one", "one two three four", "One two three four", "日本語 ▁ é\x00 \U0001f600", "a\r\nb\r\nb", LONG, LONG]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(invented_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, ["en", "fr", None][i % 3], ["a", "b", None, "é"][i % 4], None, "x", "y", "z") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(4)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def by_id(frame) -> dict:
    rows = frame.collect()
    found = {row["doc_id"]: row for row in rows}
    assert len(found) == len(rows)
    return found


def test_quality_counts(documents, texts):
    model = quality_rules.fit_trees(np.zeros((0, 10)), np.zeros(0), np.ones(10))
    found = by_id(quality_rules.judge_documents(documents, model))
    for i, text in texts.items():
        words = words_of(text)
        windows = defaultdict(list)
        for k in range(len(words) - 4):
            windows[tuple(words[k : k + 5])].append(k)
        covered = {k + j for own in windows.values() if len(own) > 1 for k in own for j in range(5)}
        lines = Counter(line for line in (text or "").split("\n") if words_of(line))
        expected = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), sum(n - 1 for n in lines.values()), len(covered)]
        assert [found[i][name] for name in quality_rules.COUNTS] == expected, text and text[:80]
        assert found[i]["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_trees_learn_and_respect_direction():
    rng = np.random.default_rng(1)
    rows = rng.random((3000, 3))
    labels = (rows[:, 0] + 0.1 * rng.random(3000) > 0.6).astype(float)
    model = quality_rules.fit_trees(rows[:2000], labels[:2000], np.array([1, -1, 0]))
    assert ((model.probability(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.93
    line = np.full((50, 3), 0.5)
    for feature, sign in ((0, 1), (1, -1)):
        moved = line.copy()
        moved[:, feature] = np.linspace(0, 1, 50)
        assert (sign * np.diff(model.probability(moved)) >= 0).all()


def test_near_duplicates_match_brute_force(documents, texts):
    sets = {}
    for i, text in texts.items():
        words = words_of((text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    found = by_id(jaccard_join.near_duplicate_groups(documents))
    assert {i: (row["n_shingles"], row["component_id"]) for i, row in found.items()} == {i: (len(own), find(i)) for i, own in sets.items()}


def test_large_groups_are_compared_in_blocks(documents, monkeypatch):
    whole = by_id(jaccard_join.near_duplicate_groups(documents))
    monkeypatch.setattr(jaccard_join, "SMALL_BLOCK", 40)
    assert by_id(jaccard_join.near_duplicate_groups(documents)) == whole


def test_ranges_follow_the_data_and_hot_shingles_are_split(spark, monkeypatch):
    """Many texts share a passage: its shingles belong to no single group, and the links stay the same."""
    passage = "all of these texts share this one passage word for word"
    own = [" ".join(f"w{k}x{j}" for j in range(30)) for k in range(40)]
    texts = [f"{passage} {text}" for text in own] + [f"{passage} {own[k]} end" for k in range(0, 40, 4)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    expected = {i: i if i < 40 else 4 * (i - 40) for i in range(50)}
    assert {i: row["component_id"] for i, row in by_id(jaccard_join.near_duplicate_groups(documents)).items()} == expected

    measured = jaccard_join.documents_with_sets(documents)
    before = jaccard_join.choose_ranges(measured)
    monkeypatch.setattr(jaccard_join, "RANGE_SHINGLES", 20)
    after = jaccard_join.choose_ranges(measured)
    assert len(after.hot) == 7 and after.hot_times.tolist() == [50] * 7
    assert after.number > before.number
    sets = np.arange(1000)
    groups, _ = after.place(np.repeat(after.hot[:1], 1000), sets)
    assert groups.min() >= after.number and np.bincount(groups).max() < 50
    assert {i: row["component_id"] for i, row in by_id(jaccard_join.near_duplicate_groups(documents)).items()} == expected


def test_components(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(50, 60)] + [(7, 7)]
    found = {row["node"]: row["root"] for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys([*range(50, 60), 100], 50)}


@pytest.mark.parametrize("capacity", [1, 5, 100_000])
def test_exact_duplicates(documents, texts, scratch_dir, capacity):
    index = exact_dedup.build_index(documents, f"{scratch_dir}/index", capacity)
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text or ""].append(i)
    for i, row in by_id(exact_dedup.find_duplicates(documents, index)).items():
        own = groups[texts[i] or ""]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (max(own), len(own), i == max(own))
        assert row["text_sha256"] == hashlib.sha256((texts[i] or "").encode()).hexdigest()
    assert exact_dedup.distinct_documents(documents).count() == len(groups)
    # A directory that sends one slot to a wrong bucket loses the texts there, and no others.
    slot = index.entries.selectExpr(f"shiftrightunsigned(key, {64 - exact_dedup.MAX_DEPTH}) AS slot").first()["slot"]
    wrong = index.directory.selectExpr("slot", f"if(slot = {slot}, -1, bucket) AS bucket")
    lost = documents.selectExpr("doc_id", f"shiftrightunsigned(xxhash64(coalesce(text, '')), {64 - exact_dedup.MAX_DEPTH}) AS slot").where(f"slot != {slot}")
    found = exact_dedup.find_duplicates(documents, exact_dedup.TextIndex(wrong, index.entries))
    assert set(by_id(found)) == set(by_id(lost)) != set(texts)


def test_mix_comes_near_its_targets(documents, texts):
    found = by_id(source_mixing.mix_documents(documents, shard_words=500))
    assert found == by_id(source_mixing.mix_documents(documents, shard_words=500))
    sources = defaultdict(list)
    for i, row in found.items():
        assert row["size"] == len(words_of(texts[i])) and 0 <= row["taken"] <= 3 * row["size"]
        sources[i % 4].append(row)
    total = sum(row["size"] for row in found.values())
    weights = {0: 1, 1: 2, 3: 3, 2: 1}  # a, b, é, null
    assert sum(own[0]["target"] for own in sources.values()) == pytest.approx(total)
    most = {source: 3 * own[0]["source_size"] for source, own in sources.items()}
    targets: dict[int, float] = {}
    while len(targets) < len(most):  # What is above its limit stops there; the others share the rest.
        open_ = {source: weights[source] for source in most if source not in targets}
        share = (total - sum(targets.values())) / sum(open_.values())
        full = {source: most[source] for source in open_ if open_[source] * share > most[source]}
        targets |= full or {source: weight * share for source, weight in open_.items()}
    for source, own in sources.items():
        assert own[0]["source_size"] == sum(row["size"] for row in own)
        assert own[0]["target"] == pytest.approx(targets[source])
        assert sum(row["taken"] for row in own) == pytest.approx(own[0]["target"], abs=8 * (2 + own[0]["source_size"] / 500))


def test_quotas_go_to_the_highest_bids(spark):
    rng = random.Random(5)
    for votes in ([rng.paretovariate(0.6) for _ in range(60)], [rng.random() * 9 for _ in range(80)], [5.0] * 7, [0.0, 0.0], [1e9, 3.0], []):
        shards = spark.createDataFrame([("s" if n % 2 else None, n, float(own)) for n, own in enumerate(votes)], "source string, shard long, votes double")
        found = {row["shard"]: row["blocks"] for row in source_mixing.apportion(shards, 8 if sum(votes) < 1e6 else 10**7).collect()}
        wanted, blocks = round(sum(votes) / (8 if sum(votes) < 1e6 else 10**7)), [0] * len(votes)
        for _ in range(wanted):
            blocks[max(range(len(votes)), key=lambda n: votes[n] / (2 * blocks[n] + 1))] += 1
        assert sorted(found.values()) == sorted(blocks) if votes == [5.0] * 7 else found == dict(enumerate(blocks))


def test_long_documents_enter_the_mix_at_their_rate(spark):
    # Source a is so large that less than a quarter of it is wanted.
    sizes = [("a", 40_000)] * 60 + [("a", 300)] * 600 + [("b", 20_000)] * 21 + [("c", 20_000)] * 31
    rows = [(n, source, size) for n, (source, size) in enumerate(sizes)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size int").selectExpr("doc_id", "source", "repeat('w ', size) as text")
    found = Counter(sizes[row["doc_id"]] for row in source_mixing.mixed_documents(table).select("doc_id").collect())
    rate = sum(size for _, size in sizes) / 6 / (60 * 40_000 + 600 * 300)
    assert rate < 0.25
    assert found["a", 40_000] == pytest.approx(60 * rate, abs=8)
    assert found["a", 300] == pytest.approx(600 * rate, abs=40)


def test_pieces_decode_to_the_text(documents, texts):
    path = merge_dropout.default_model()
    seeds = [by_id(merge_dropout.encode_documents(documents, path, 0.3, seed)) for seed in (1, 1, 2)]
    assert seeds[0] == seeds[1] != seeds[2]
    assert all(row["lossless"] for found in seeds for row in found.values())
    reader = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = by_id(merge_dropout.encode_documents(documents, path, 0.0))
    assert all(plain[i]["pieces"] == reader.encode(text) for i, text in texts.items() if text and "▁" not in text and text is not LONG)


def test_words_split_anew_wherever_they_stand(spark):
    model = merge_dropout.load_model(merge_dropout.default_model())
    text = " ".join(["international"] * 4_000)

    def splits(salt: int, seed: int) -> list[tuple[int, ...]]:
        pieces, _ = merge_dropout.encode_texts(model, [text], np.array([salt]), 0.1, seed)
        starts = np.flatnonzero(np.isin(pieces, [i for i in set(pieces.tolist()) if model.chars[model.edges[i]] == 0x20]))
        return [tuple(part.tolist()) for part in np.split(pieces, starts[1:])]

    one, other_seed, other_text = splits(1, 0), splits(1, 1), splits(2, 0)
    assert len(one) == 4_000 and len(set(one)) > 20 and one == splits(1, 0)
    for other in (other_seed, other_text):
        assert sum(a != b for a, b in zip(one, other, strict=True)) > 1_000
    copies = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string").coalesce(1)
    found = merge_dropout.encode_documents(copies, merge_dropout.default_model()).collect()
    assert found[0]["pieces"] != found[1]["pieces"] and all(row["lossless"] for row in found)


def test_pseudonyms_keep_format_and_links(spark):
    # All of these values are made up for the test.
    texts = ["call +1 (017) 555-7713 or 4111 1111 1111 1111, 192.168.10.4", "4111 1111 1111 1111 on 2024-02-29 and 29.02.2024", "no 4111 1111 1111 1112, 999.1.1.1 or 2023-02-30", "", None, "ann.lee7@mail.example.com"]
    rows = by_id(pseudonyms.pseudonymise_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key"))
    card = re.compile(r"\d{4} \d{4} \d{4} \d{4}")
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4} or \d{4} \d{4} \d{4} \d{4}, \d+\.\d+\.\d+\.\d+", rows[0]["text"])
    new = card.search(rows[0]["text"]).group()
    assert new == card.search(rows[1]["text"]).group() != "4111 1111 1111 1111"
    digits = [int(d) for d in new.replace(" ", "")][::-1]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    iso, dotted = re.search(r"on (\d+)-(\d+)-(\d+) and (\d+)\.(\d+)\.(\d+)", rows[1]["text"]).group(1, 2, 3), rows[1]["text"][-10:].split(".")
    assert list(iso) == dotted[::-1] != ["2024", "02", "29"]
    assert [rows[i]["text"] for i in (2, 3, 4)] == texts[2:5] and "ann.lee7" not in rows[5]["text"]


def test_pseudonyms_have_a_secret_key_unless_one_is_given(spark, tmp_path):
    """The number is made up for the test."""
    rows = [(1, "call +1 (415) 555-2671"), (2, "or +1 (415) 555-2671 again"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))

    def numbers(key=None):
        found = by_id(pseudonyms.private_values_replaced(spark, str(tmp_path), key))
        assert found[3]["text"] is None
        first, second = (found[k]["text"].removeprefix("call ").removeprefix("or ").removesuffix(" again") for k in (1, 2))
        assert first == second != "+1 (415) 555-2671"
        return first

    assert numbers() != numbers()
    assert numbers("mine") == numbers("mine")


def test_pseudonyms_of_neighbouring_and_national_values(spark):
    # All of these values are made up for the test.
    phone, others = "+1 (826) 555-4081", ["190.137.223.204", "1990-12-31", "123-45-6789", "4111 1111 1111 1111", "31/12/1990"]
    texts = [phone, *(f"{phone} {other}" for other in others), *others, "(826) 555-4081", "826-555-4081,1-826-555-4081", "030 5550 1234", "31/12/1990", "12/31/1990"]
    texts += ["pages 393-440 (1998) of 2,500 in 3.141 592 6535", "1234 5678 9012 3456"]
    found = by_id(pseudonyms.pseudonymise_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key"))
    new = [found[n]["text"] for n in range(len(texts))]
    assert new[1:6] == [f"{new[0]} {other}" for other in new[6:11]]
    assert all(a != b and re.sub(r"\d", "0", a) == re.sub(r"\d", "0", b) for a, b in zip([phone, *others[1:]], [new[0], *new[7:11]], strict=True))
    digits = re.sub(r"\D", "", new[0])[1:]
    assert [re.sub(r"\D", "", text) for text in new[11:13]] == [digits, f"{digits}1{digits}"]
    assert re.fullmatch(r"0\d\d \d{4} \d{4}", new[13]) and new[13] != texts[13]
    assert int(new[14][:2]) > 12 and 1 <= int(new[14][3:5]) <= 12 and new[14] != texts[14]
    assert new[16:] == texts[16:]


def test_permutation_is_one_to_one(spark):
    from pyspark.sql import functions as F

    pairs = spark.range(7 * 11).select(pseudonyms.permuted(F.expr("id div 11"), F.expr("id % 11"), F.lit(7), F.lit(11), "k").alias("x"))
    assert pairs.distinct().count() == 77


def test_languages_by_profile(spark):
    # Invented words from two alphabets of syllables.
    rng = random.Random(5)
    syllables = {"xx": ["ka", "to", "ri", "mu"], "yy": ["sch", "ein", "ung", "ber"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30)), lang) for i, lang in enumerate(["xx", "yy"] * 40)]
    documents = spark.createDataFrame([*rows, (90, None, "xx"), (91, "12 ?! 34", "yy"), (92, "", None)], "doc_id long, text string, lang string")
    found = by_id(language_profiles.predict_languages(documents, language_profiles.learn_profiles(documents.where("doc_id < 40"))))
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows)
    assert all((found[i]["lang_pred"], found[i]["score"]) == ("und", 0.0) for i in (90, 91, 92))


def test_license_notices(spark):
    notice = license_scan.TEMPLATES["mit-text"][0]
    texts = ["x " * 50 + notice, "Used under the GNU General Public License, version 3. All rights reserved.", "cc by-nc and rights reserved", None, "a mit licence"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(license_scan.scan_licenses(documents, license_scan.build_notice_index(documents)))
    assert found[0]["labels"] == "mit-text" and found[0]["score"] == 1.0 and found[0]["n_base"] == 0
    assert (found[1]["base_labels"], found[1]["n_base"], found[1]["first_word"], found[1]["last_word"]) == ("gpl,reserved", 2, 4, 9)
    assert (found[2]["labels"], found[2]["n_words"]) == ("cc-by", 6) and found[3]["score"] == found[4]["score"] == 0.0


def test_license_notices_in_other_wordings(spark):
    wordings = {
        "MIT License": "mit",
        "Apache License 2.0": "apache-2.0",
        "This code is available to all under an MIT license.": "mit",
        "You can redistribute it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License": "gpl,gpl-3.0",
        "GNU Affero General Public License, version 3": "agpl-3.0,gpl",
        "Mozilla Public License 1.1": "",
        "The film was released into the public domain.": "",
    }
    documents = spark.createDataFrame(list(enumerate(wordings)), "doc_id long, text string")
    found = by_id(license_scan.scan_licenses(documents, license_scan.build_notice_index(documents)))
    assert [found[n]["labels"] for n in range(len(wordings))] == list(wordings.values())
    assert found[0]["score"] == found[1]["score"] == 1


def test_notices_match_brute_force(spark):
    rng = random.Random(7)
    entries = [(label, notice, keys) for label, (notice, keys) in license_scan.TEMPLATES.items()]
    entries += [(label, wording, [wording]) for label, wordings in license_scan.WORDINGS.items() for wording in wordings]
    vocabulary = [word for _, notice, _ in entries for word in notice.split()]
    texts = [None, "", "mit", "MIT\nlicense", "license " * 30_000 + "mit license"]
    for _ in range(300):
        notice = rng.choice(entries)[1].split()
        if rng.random() < 0.4:
            notice[rng.randrange(len(notice))] = rng.choice(vocabulary)
        start = rng.randrange(3) if rng.random() < 0.3 else 0
        texts.append(" ".join([*rng.choices(vocabulary, k=rng.randrange(6)), *notice[start:], *rng.choices(vocabulary, k=rng.randrange(6))]))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(license_scan.scan_licenses(documents, license_scan.build_notice_index(documents)))

    def cut(text: str | None) -> list[str]:
        return re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").translate(LOWER))

    for i, text in enumerate(texts):
        words = cut(text)
        labels = {label for phrase, label in license_scan.PHRASES.items() if f" {phrase} " in f" {' '.join(words)} "}
        score = 0.5 * bool(labels)
        for label, notice, keys in entries:
            whole = cut(notice)
            spots = [next(k for k in range(len(whole)) if whole[k : k + len(key)] == key) for key in map(cut, keys)]
            for begin in range(-len(whole), len(words)) if set(cut(keys[0])) <= set(words) else ():
                if all(begin + k >= 0 and words[begin + k : begin + k + len(key)] == key for k, key in zip(spots, map(cut, keys), strict=True)):
                    labels.add(label)
                    score = max(score, sum(0 <= begin + k < len(words) and words[begin + k] == word for k, word in enumerate(whole)) / len(whole))
        assert (found[i]["labels"], round(found[i]["score"], 9)) == (",".join(sorted(labels)), round(score, 9)), text and text[:99]


def test_toxicity_on_held_out_texts(spark):
    # Neutral made-up words stand for insults.
    rng = random.Random(9)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(3, 8))) for _ in range(600)]
    rows = []
    for i in range(900):
        own = rng.choices(words, k=60)
        if i % 3 == 0:
            own[10:13] = rng.choices(["zorgblatt", "quibbelfex", "wuzzlekop"], k=3)
        rows.append((i, " ".join(own), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(table, table.where("doc_id < 600"))
    found = by_id(toxicity.score_toxicity(table, model))
    assert np.mean([found[i]["predicted"] == toxic for i, _, toxic in rows[600:]]) > 0.95


def test_inflected_and_rare_insults_raise_the_score(spark):
    # Neutral made-up words stand for insults; one of them is in 1.5 % of the toxic texts.
    rng = random.Random(10)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(3, 8))) for _ in range(600)]
    rows = []
    for i in range(4_000):
        own, toxic = rng.choices(words, k=30), i % 2
        if toxic:
            own[10] = "mumpfgnarl" if i % 133 == 1 or i % 133 == 2 else rng.choice(["zorgblatt", "quibbelfex", "wuzzlekop"])
        rows.append((i, " ".join(own), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(table, table)
    plain = " ".join(words[:30])
    texts = [plain, None, "", *(f"{plain} {word}" for word in ("zorgblatts", "quibbelfexes", "wuzzlekopp", "mumpfgnarl")), f"{plain} " * 5_000 + "zorgblatt"]
    found = by_id(toxicity.score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model))
    scores = [found[i]["score"] for i in range(len(texts))]
    assert max(scores[:3]) < 0.5 and min(scores[3:]) > max(scores[:3]), scores


def test_main_text_of_pages(spark):
    page = (
        '<html><head><title>T</title></head><body><nav><a>Menu</a></nav>{ad}<article><h1>Head {n}</h1><p>One &amp; <b>two</b>\n {n}<br>x<p>Last &lt;{n}&gt;</p>'
        '<script>"</p>"</script><div class="comments"><p>me too</p></div></article><aside>side</aside><footer>foot</footer></body></html>'
    )
    plain = "<body><div><p>Printed everywhere</p><h2>Shared heading</h2><p>Only here {n}</p></div></body>"
    rows = [(n, "https://a.example/1", page.format(n=n, ad='<div class="ad">buy</div>' if n % 2 else "")) for n in range(6)]
    rows += [(n, "https://b.example/1", plain.format(n=n)) for n in range(6, 9)] + [(9, None, None), (10, "bad url", ""), (11, None, "<p>open <<b")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {row["page_id"]: row for row in page_wrappers.extract_pages(pages, page_wrappers.infer_wrappers(pages)).collect()}
    assert all(found[n]["text"] == f"Head {n}\nOne & two {n} x\nLast <{n}>" for n in range(6))
    assert all(found[n]["text"] == f"Shared heading\nOnly here {n}" for n in range(6, 9)) and found[9]["text"] == found[10]["text"] == ""
    assert len(found) == 12 and found[0]["n_chars"] == len(found[0]["text"])


def texts_of_pages(spark, rows: list[tuple[str, str]]) -> list[str]:
    """Main texts of pages given as host and body."""
    table = [(n, f"https://{host}/{n}", f"<html>{body}</html>") for n, (host, body) in enumerate(rows)]
    pages = spark.createDataFrame(table, "page_id long, url string, html string")
    found = {row["page_id"]: row["text"] for row in page_wrappers.extract_pages(pages, page_wrappers.infer_wrappers(pages)).collect()}
    return [found[n] for n in range(len(rows))]


def test_text_of_a_single_page_is_no_template_text(spark):
    alone, copied = "<body><div><h1>Title</h1><p>Text</p></div></body>", "<body><div><h1>Copy</h1><p>Same</p></div></body>"
    many = [f"<body><div><pre>Printed everywhere</pre><p>Only here {n}</p>{'<blockquote>Quoted once</blockquote>' * (n == 2)}</div></body>" for n in range(5)]
    found = texts_of_pages(spark, [("one.example", alone), *[("copies.example", copied)] * 4, *[("many.example", body) for body in many]])
    assert found[:5] == ["Title\nText"] + ["Copy\nSame"] * 4
    assert found[5:] == [f"Only here {n}" + "\nQuoted once" * (n == 2) for n in range(5)]


def test_template_text_inside_articles(spark):
    # The same made-up line stands in every article; only one of the hosts also prints it elsewhere.
    article = "<article><h1>Head {n}</h1><p>Own {n}</p><div class='x'>Read more on our site</div><h2>Conclusion</h2><p>Shared end</p></article>"
    hosts = [("a.example", f"<body>{article}<div class='y'>Read more on our site</div></body>"), ("b.example", f"<body>{article}</body>")]
    found = texts_of_pages(spark, [(host, body.format(n=n)) for host, body in hosts for n in range(5)])
    assert found[:5] == [f"Head {n}\nOwn {n}\nConclusion\nShared end" for n in range(5)]
    assert found[5:] == [f"Head {n}\nOwn {n}\nRead more on our site\nConclusion\nShared end" for n in range(5)]


def test_shared_parts_of_unmarked_articles(spark):
    body = "<body><pre>Our site</pre><h1>Dish {n}</h1><p>Cut su<wbr>per {n}</p><h2>Conclusion</h2><pre>Enjoy.</pre><p>Eat {n}</p><pre>Come back soon</pre></body>"
    assert texts_of_pages(spark, [("a.example", body.format(n=n)) for n in range(5)]) == [f"Dish {n}\nCut super {n}\nConclusion\nEnjoy.\nEat {n}" for n in range(5)]


def test_very_long_page(spark):
    paragraphs = [f"Line {k}" for k in range(30_000)]
    body = "<body><article>" + "".join(f"<p>{text}</p>" for text in paragraphs) + "</article></body>"
    assert texts_of_pages(spark, [("a.example", body)]) == ["\n".join(paragraphs)]


def test_names_of_elements_around_the_main_text(spark):
    bodies = [
        '<body class="has-sidebar"><p>Text</p><div class="site-footer">foot</div><div class="sidebar">side</div></body>',
        '<body class="sidebar"><article class="post tag-search category-social"><p>Text</p></article></body>',
        '<body><div class="widget"><main id="search"><p>Text</p><div class="comments-area"><article>me too</article></div></main></div></body>',
        '<body><div class="social"><article><header class="entry-header"><h1>Text</h1></header></article><div id="comments"><article>me too</article></div></div></body>',
        '<body><article><div class="no-sidebar"><p>Text</p></div></article><div><div class="related-posts"><article>Other</article></div></div></body>',
    ]
    assert texts_of_pages(spark, [(f"{n}.example", body) for n, body in enumerate(bodies)]) == ["Text"] * len(bodies)


def test_shared_and_missing_ids_lose_no_text(spark):
    # Made-up rows: ids that repeat or are missing, and columns named like those that operators make.
    words = [f"w{k}" for k in range(60)]
    first, near, other = " ".join(words), " ".join([*words[:-1], "end"]), "quite another text of seven words"
    schema = "doc_id long, text string, source string, key string, row string, times long, which string"

    def table(*rows):
        return spark.createDataFrame([(i, text, "a", "k", "r", 7, "w") for i, text in rows], schema)

    def pairs(frame):
        assert frame.columns == ["doc_id", "text", "source", "key", "row", "times", "which"]
        return sorted(((row["doc_id"], row["text"]) for row in frame.collect()), key=str)

    repeated = table((5, first), (5, first), (3, first), (5, other), (None, near), (None, near), (2, None), (1, ""))
    assert pairs(exact_dedup.distinct_documents(repeated)) == sorted([(5, first), (5, other), (None, near), (2, None)], key=str)
    shared = table((3, first), (5, near), (5, other), (6, near), (None, None))
    assert pairs(jaccard_join.distinct_documents(shared)) == sorted([(3, first), (5, near), (5, other), (None, None)], key=str)
    mixed = table((5, first), (5, first), (5, other), (None, near))
    assert pairs(source_mixing.mixed_documents(mixed)) == pairs(mixed)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        quality_rules.judge_documents(empty, quality_rules.train_quality_model(empty, labels)),
        jaccard_join.near_duplicate_groups(empty),
        exact_dedup.distinct_documents(empty),
        source_mixing.mix_documents(empty),
        merge_dropout.encode_documents(empty, merge_dropout.default_model()),
        pseudonyms.pseudonymise_documents(empty, "k"),
        language_profiles.predict_languages(empty, language_profiles.learn_profiles(empty)),
        license_scan.scan_licenses(empty, license_scan.build_notice_index(empty)),
        toxicity.score_toxicity(empty, toxicity.train_toxicity_model(empty, labels)),
    ]
    assert [result.count() for result in results] == [0] * len(results)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert page_wrappers.extract_pages(pages, page_wrappers.infer_wrappers(pages)).count() == 0
