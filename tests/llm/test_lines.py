"""Lines shared by many documents, against a plain-Python version on made-up rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from microtab.llm import lines

SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
NOTICE = "All rights reserved. Printed in Grünau, not for resale."
DOCS = "doc_id long, text string, n_lines string, lang string"


def _key(line: str) -> str:
    return line.strip(" \t\n\x0b\f\r").translate(SMALL)


def _expected(rows, min_chars, min_docs):
    held = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None:
                held[_key(line)].add(doc_id)

    def stays(doc_id, line):
        docs = held[_key(line)]
        return len(_key(line)) < min_chars or len(docs) < min_docs or doc_id == max(docs)

    result = []
    for doc_id, text in rows:
        found = (text or "").split("\n")
        kept = [line for line in found if stays(doc_id, line)]
        result.append((doc_id, "\n".join(kept), len(found), len(found) - len(kept)))
    return sorted(result, key=str)


@pytest.mark.parametrize("min_docs", [3, 5, 6])
def test_shared_lines_go_from_all_but_one_document(spark, min_docs):
    rows = [(i, f"Own text {i}\n\t{NOTICE.upper() if i % 2 else NOTICE}  \n\nend") for i in range(5)]
    # Upper-case Ü is another letter than ü: only A-Z count as a-z.
    rows += [(10, NOTICE), (10, NOTICE), (None, f"{NOTICE}\nno id"), (11, None), (12, ""), (13, "\n"), (14, "short\n" * 50)]
    rows += [(20, "\n".join([NOTICE.replace("ü", "Ü")] * 3000)), (21, f"{NOTICE}\n" * 2000), (22, "x" * 300_000)]
    docs = spark.createDataFrame([(*r, "clash", "de") for r in rows], DOCS)
    got = lines.drop_shared_lines(docs, min_docs=min_docs)
    assert got.columns == ["doc_id", "text", "lang", "n_lines", "n_dropped"]
    assert sorted([(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()], key=str) == _expected(rows, 40, min_docs)


def test_empty_table(spark):
    nothing = spark.createDataFrame([], DOCS)
    assert lines.drop_shared_lines(nothing).count() == 0 and lines.line_report(nothing).count() == 0
