"""Search texts for short license notices, tolerating small edits.

With up to k edits spread over a notice that is cut into k + 1 pieces, at least one piece stays intact. Plain
string search for the pieces is fast and finds every place where a notice can be; only around those places does
the regex library look for the whole notice with at most k edits.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerfold.llm.text import split_words

# Notice wordings, their labels, and the edits (letters added, dropped or changed) they tolerate.
NOTICES = [
    ("gnu general public license", "gpl", 2),
    ("apache license", "apache", 1),
    ("cc by", "cc-by", 0),
    ("mit license", "mit", 1),
    ("gnu lesser general public license", "lgpl", 2),
    ("mozilla public license", "mpl", 2),
    ("creative commons attribution", "cc-by", 2),
    ("permission is hereby granted free of charge to any person", "mit", 4),
    ("redistribution and use in source and binary forms", "bsd", 4),
    ("this program is free software you can redistribute it", "gpl", 4),
]
SPANS = ("struct<n_words: bigint, spans: array<struct<label: string, notice: string, first_word: bigint, "
         "last_word: bigint, edits: int>>>")


@dataclass
class Notice:
    """A wording with its search pieces (and where each begins) and its fuzzy pattern."""

    wording: str
    label: str
    edits: int

    def __post_init__(self):
        cuts = [round(i * len(self.wording) / (self.edits + 1)) for i in range(self.edits + 2)]
        self.pieces = [(self.wording[a:b], a) for a, b in zip(cuts, cuts[1:])]
        self.pattern = regex.compile("(?b)(?<= )(?:%s){e<=%d}(?= )" % (regex.escape(self.wording), self.edits))


def notices(wordings: list[tuple[str, str, int]] = NOTICES) -> list[Notice]:
    return [Notice(w, label, edits) for w, label, edits in wordings]


def find_notices(text: str | None, known: list[Notice]) -> tuple[int, list[dict]]:
    """(number of words, notices found) in a text.

    Letter case and everything between words are ignored. Every exact place counts, whole words only; of places
    with edits, those that overlap an exact place of the same label are left out, and so are weaker overlaps.
    """
    words = split_words(text)
    line = f" {b' '.join(words).decode('utf-8', 'surrogatepass')} "  # as letters, so that any changed one is one edit
    found = []
    for notice in known:
        size, slack = len(notice.wording), notice.edits
        windows, exact = set(), set()
        for piece, offset in notice.pieces:
            at = line.find(piece)
            while at >= 0:
                start = at - offset
                if start > 0 and line[start - 1:start + size + 1] == f" {notice.wording} ":
                    exact.add(start)
                elif slack:
                    windows.add(start)
                at = line.find(piece, at + 1)
        places = [(0, start, start + size) for start in exact]
        for start in windows:
            begin = max(0, start - slack - 1)
            match = notice.pattern.search(line, begin, start + size + slack + 1)
            if match:
                places.append((sum(match.fuzzy_counts), match.start(), match.end()))
        taken: list[tuple[int, int]] = []
        for edits, start, end in sorted(places):
            if edits and any(start < b and a < end for a, b in taken):
                continue
            taken.append((start, end))
            first = line.count(" ", 0, start) - 1
            found.append({"label": notice.label, "notice": notice.wording, "first_word": first,
                          "last_word": first + line.count(" ", start, end), "edits": edits})
    return len(words), sorted(found, key=lambda f: (f["first_word"], f["notice"]))


def license_spans(text: Column, wordings: list[tuple[str, str, int]] = NOTICES) -> Column:
    """The number of words of each text and the license notices in it, with label, word span and edits.

    Null and empty texts have no words and no notices.
    """
    known = notices(wordings)
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([
        ("label", pa.string()), ("notice", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
        ("edits", pa.int32())])))])

    @F.arrow_udf(SPANS)
    def search(texts: pa.Array) -> pa.Array:
        found = (find_notices(t.as_py(), known) for t in texts)
        return pa.array([{"n_words": n, "spans": spans} for n, spans in found], kind)

    return search(text)
