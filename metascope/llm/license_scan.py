"""Finding licence notices in texts through a positional index of rare words.

Each template is a notice in one of its usual wordings. The rarest words of its key phrases, by how few
documents of the whole corpus have them, are indexed with their positions. Where a text has such a word, the
index says where the template would begin. Only places on which all indexed words of a template agree are
looked at. They count if the key phrases of the template stand there word for word, whatever the words around
them; the score is the share of template words found in their places. A few plain phrases are reported
wherever they stand.

Texts are lower-cased (A-Z). A word is a run of digits, a-z and characters beyond ASCII. A null text is
empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metascope.llm.corpus import read_corpus
from metascope.llm.textarrays import Texts, slices, span_hashes, word_spans

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label: the notice, and the phrases that must stand in it.
TEMPLATES = {
    "apache-2.0": ("Licensed under the Apache License, Version 2.0", ["apache license version 2 0"]),
    "mit": ("Released under the MIT License", ["mit license"]),
    "mit-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        ["permission is hereby granted free of charge", "to any person obtaining a copy"],
    ),
    "gpl-2.0": ("licensed under the GNU General Public License, version 2", ["gnu general public license version 2"]),
    "gpl-3.0": ("licensed under the GNU General Public License, version 3", ["gnu general public license version 3"]),
    "lgpl": ("licensed under the GNU Lesser General Public License", ["lesser general public license"]),
    "agpl-3.0": ("licensed under the GNU Affero General Public License, version 3", ["affero general public license"]),
    "mpl-2.0": ("subject to the terms of the Mozilla Public License, v. 2.0", ["mozilla public license v 2 0"]),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        ["redistribution and use in source and binary forms", "are permitted provided that"],
    ),
    "isc": (
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
        ["permission to use copy modify and", "for any purpose with or without fee"],
    ),
    "cc-by-4.0": ("Licensed under CC BY 4.0", ["cc by 4 0"]),
    "cc-by-sa-4.0": ("Licensed under CC BY-SA 4.0", ["cc by sa 4 0"]),
    "cc-by-nc-4.0": ("Licensed under CC BY-NC 4.0", ["cc by nc 4 0"]),
    "cc0-1.0": ("Released under CC0 1.0 Universal", ["cc0 1 0"]),
    "unlicense": ("This is free and unencumbered software released into the public domain", ["unencumbered software released into the public domain"]),
}
#: Other usual wordings of the same licences; all their words are key phrases.
WORDINGS = {
    "apache-2.0": ["Apache License 2.0", "Apache License v2.0", "Apache License, v. 2.0", "Apache License Version 2", "Apache 2.0 License", "Apache Software License 2.0", "Apache-2.0", "apache.org/licenses/LICENSE-2.0"],
    "mit": ["MIT License", "MIT-licensed", "The MIT/X11 License", "License: MIT", "opensource.org/licenses/MIT"],
    "gpl-2.0": [
        "the General Public License, version 2", "GNU General Public License v2", "GNU General Public License v2.0", "GNU General Public License v. 2", "GNU General Public License 2", "version 2 of the GNU General Public License",
        "GNU General Public License as published by the Free Software Foundation; either version 2", "GNU General Public License as published by the Free Software Foundation; version 2",
        "GNU General Public License version 2", "GNU General Public License (GPL) version 2", "GPLv2", "GPL v2", "GPL-2.0", "GPL version 2",
    ],
    "gpl-3.0": [
        "the General Public License, version 3", "GNU General Public License v3", "GNU General Public License v3.0", "GNU General Public License v. 3", "GNU General Public License 3", "version 3 of the GNU General Public License",
        "GNU General Public License as published by the Free Software Foundation, either version 3", "GNU General Public License as published by the Free Software Foundation, version 3",
        "GNU General Public License version 3", "GNU General Public License (GPL) version 3", "GPLv3", "GPL v3", "GPL-3.0", "GPL version 3",
    ],
    "lgpl": ["GNU Lesser General Public License", "GNU Library General Public License", "LGPL", "LGPLv2", "LGPLv3"],
    "agpl-3.0": ["GNU Affero General Public License", "AGPLv3", "AGPL v3", "AGPL-3.0"],
    "mpl-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License v2.0", "MPL 2.0", "MPLv2", "mozilla.org/MPL/2.0"],
    "bsd": ["BSD License", "BSD Licence", "BSD-style license", "BSD 2-Clause", "BSD 3-Clause", "2-clause BSD", "3-clause BSD", "New BSD License", "Simplified BSD License"],
    "isc": ["ISC License", "ISC Licence", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"],
    "cc-by-4.0": ["Creative Commons Attribution 4.0", "creativecommons.org/licenses/by/4.0"],
    "cc-by-sa-4.0": ["Creative Commons Attribution-ShareAlike 4.0", "Creative Commons Attribution-Share Alike 4.0", "creativecommons.org/licenses/by-sa/4.0"],
    "cc-by-nc-4.0": ["Creative Commons Attribution-NonCommercial 4.0", "Creative Commons Attribution-Non Commercial 4.0", "creativecommons.org/licenses/by-nc/4.0"],
    "cc0-1.0": ["CC0 1.0", "CC0 Public Domain Dedication", "Creative Commons Zero", "creativecommons.org/publicdomain/zero/1.0"],
    "unlicense": ["The Unlicense", "unlicense.org"],
}

#: Rare words that are indexed for each template; short key phrases have fewer.
RARE_WORDS = 3

_CODE = np.arange(256)
_WORD_BYTES = ((_CODE >= 0x30) & (_CODE <= 0x39)) | ((_CODE >= 0x61) & (_CODE <= 0x7A)) | (_CODE >= 0x80)


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts and the number of each text."""
    texts = texts.lower_case()
    starts, ends = word_spans(texts, _WORD_BYTES)
    return span_hashes(texts.prefix_hashes(), starts, ends), texts.count(starts)


def word_hashes(text: str) -> np.ndarray:
    return _words(next(slices(pa.array([text]))))[0]


@dataclass
class NoticeIndex:
    """Postings of rare words, ascending by word: template and position. Templates and phrases as word hashes.

    labels, notices and keys have an item for each wording; indexed is the number of its words that have postings.
    """

    rare: np.ndarray
    template: np.ndarray
    position: np.ndarray
    indexed: np.ndarray
    labels: list[str]
    notices: list[np.ndarray]
    keys: list[list[tuple[int, np.ndarray]]]


def document_frequencies(documents: DataFrame, words: np.ndarray) -> dict[int, int]:
    """In how many documents each of these word hashes occurs; counts of all documents, a row per word."""
    words = np.unique(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            for texts in slices(batch["text"]):
                hashes, counts = _words(texts)
                at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                known = words[at] == hashes
                owner = np.repeat(np.arange(len(texts)), counts)[known]
                total += np.bincount(np.unique(owner * len(words) + at[known]) % len(words), minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(words))), pa.array(total)], ["word", "n"])

    rows = documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {int(words[row["word"]]): row["n"] for row in rows}


def build_notice_index(documents: DataFrame, templates: dict[str, tuple[str, list[str]]] = TEMPLATES, wordings: dict[str, list[str]] = WORDINGS) -> NoticeIndex:
    """Index the rarest words in the key phrases of each template, by their frequency in these documents."""
    entries = [(label, *template) for label, template in templates.items()]
    entries += [(label, wording, [wording]) for label in templates for wording in wordings.get(label, [])]
    notices = [word_hashes(notice) for _, notice, _ in entries]
    found = document_frequencies(documents, np.concatenate(notices))
    postings, keys = [], []
    for k, (notice, (_, _, phrases)) in enumerate(zip(notices, entries, strict=True)):
        own = []
        for phrase in map(word_hashes, phrases):
            at = next(i for i in range(len(notice)) if np.array_equal(notice[i : i + len(phrase)], phrase))
            own.append((at, phrase))
        keys.append(own)
        inside = sorted({i for at, phrase in own for i in range(at, at + len(phrase))}, key=lambda i: (found.get(int(notice[i]), 0), i))
        postings += [(int(notice[i]), k, i) for i in inside[:RARE_WORDS]]
    rare, template, position = zip(*sorted(postings), strict=True)
    indexed = np.bincount(template, minlength=len(entries))
    return NoticeIndex(np.array(rare, np.uint64), np.array(template), np.array(position), indexed, [label for label, _, _ in entries], notices, keys)


def _phrase_places(hashes: np.ndarray, room: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Indexes of the words at which the phrase stands within one text; room: words left in the text."""
    at = np.flatnonzero(hashes == phrase[0])
    for k, word in enumerate(phrase[1:], 1):
        at = at[(room[at] > k)]
        at = at[hashes[at + k] == word]
    return at


def _notices(hashes: np.ndarray, owner: np.ndarray, first: np.ndarray, last: np.ndarray, index: NoticeIndex) -> Iterator[tuple[int, str, float]]:
    """Text, label and score of each notice found. first, last: bounds of the text of each word."""
    low, high = np.searchsorted(index.rare, hashes), np.searchsorted(index.rare, hashes, side="right")
    hits = np.flatnonzero(high > low)
    count = (high - low)[hits]
    posting = np.repeat(low[hits] - np.cumsum(count) + count, count) + np.arange(count.sum())
    word = np.repeat(hits, count)
    begin, template = word - index.position[posting], index.template[posting]
    _, at, agree = np.unique((template << 40) + begin, return_index=True, return_counts=True)
    at = at[agree == index.indexed[template[at]]]
    word, begin, template = word[at], begin[at], template[at]
    for k in np.unique(template):
        mine = template == k
        starts, texts = begin[mine], owner[word[mine]]
        for i, phrase in index.keys[k]:
            inside = (starts + i >= first[texts]) & (starts + i + len(phrase) <= last[texts])
            starts, texts = starts[inside], texts[inside]
            for j, key in enumerate(phrase, i):
                same = hashes[starts + j] == key
                starts, texts = starts[same], texts[same]
        notice = index.notices[k]
        at = starts[:, None] + np.arange(len(notice))
        inside = (at >= first[texts, None]) & (at < last[texts, None])
        score = (inside & (hashes[np.clip(at, 0, len(hashes) - 1)] == notice)).mean(1)
        yield from zip(texts.tolist(), [index.labels[k]] * len(texts), score.tolist(), strict=True)


def scan_licenses(documents: DataFrame, index: NoticeIndex, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """doc_id, n_words, n_base, first_word, last_word, base_labels, labels and score of each document.

    n_base counts the places of plain phrases, first_word and last_word are the first and last of them;
    score is that of the best notice, 0.5 at least where a plain phrase stands, else 0.
    """
    plain = [(label, word_hashes(phrase)) for phrase, label in phrases.items()]
    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    names = re.findall(r"(\w+) \w+(?:,|$)", schema)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for texts in slices(batch["text"]):
                hashes, counts = _words(texts)
                last = np.cumsum(counts)
                first = last - counts
                owner = np.repeat(np.arange(len(texts)), counts)
                room = last[owner] - np.arange(len(hashes))
                places: dict[int, list[int]] = {}
                base: dict[int, set[str]] = {}
                for label, phrase in plain:
                    for at in _phrase_places(hashes, room, phrase):
                        places.setdefault(int(owner[at]), []).append(int(at - first[owner[at]]))
                        base.setdefault(int(owner[at]), set()).add(label)
                labels, scores = {k: set(v) for k, v in base.items()}, dict.fromkeys(base, 0.5)
                for text, label, score in _notices(hashes, owner, first, last, index):
                    labels.setdefault(text, set()).add(label)
                    scores[text] = max(scores.get(text, 0.0), score)
                for k, n in enumerate(counts.tolist()):
                    own = places.get(k, [])
                    rows.append((n, len(own), min(own, default=None), max(own, default=None), ",".join(sorted(base.get(k, ()))), ",".join(sorted(labels.get(k, ()))), scores.get(k, 0.0)))
            kinds = [*[pa.int64()] * 4, pa.string(), pa.string(), pa.float64()]
            columns = zip(*rows, strict=True) if rows else [()] * 7
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(list(c), t) for c, t in zip(columns, kinds, strict=True))], names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and phrases in every document."""
    documents = read_corpus(spark, tables_dir, "documents")
    return scan_licenses(documents, build_notice_index(documents))
