"""Shared lines: against SQL, in small tables with odd rows, and after documents leave again."""

import os
import random
from collections import Counter

import pytest

from audiencelab.llm.lines import DOCUMENT_LINES_SQL, CuckooFilter, change_index, document_shared_lines, drop_repeated_lines, may_hold
from tests.oracle import assert_matches_sql

SCHEMA = "doc_id long, text string, n_lines string, id string"


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_shared_lines_equal_sql(spark, data_root, size):
    tables = os.path.join(data_root, size)
    assert_matches_sql(document_shared_lines(spark, tables), tables, DOCUMENT_LINES_SQL)


def plain(docs, min_docs, min_chars):
    """The same in a few lines of Python."""
    ascii_lower = {c: c + 32 for c in range(65, 91)}
    keys = [[line.strip(" \t\n\v\f\r").translate(ascii_lower) for line in (d[1] or "").split("\n")] for d in docs]
    held = Counter(k for ks in keys for k in set(ks) if len(k) >= min_chars)
    out = []
    for d, ks in zip(docs, keys):
        lines = (d[1] or "").split("\n")
        kept = [x for x, k in zip(lines, ks) if held[k] < min_docs]
        out.append((d[0], "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def cleaned(docs, index):
    rows = drop_repeated_lines(docs, index).select("doc_id", "text", "n_lines", "n_dropped").collect()
    return sorted((tuple(r) for r in rows), key=repr)


def test_index_takes_documents_in_and_out(spark):
    random.seed(3)
    # Invented texts: few different lines in many spellings, some of them odd.
    lines = ["Menu", " menu\t", "MENÜ", "menü", "", "  ", "a", "Ä", "ß\r", "long " * 2000, "Rest of the page", "x "]
    texts = ["\n".join(random.choices(lines, k=random.randint(0, 6))) for _ in range(80)] + [None, "", "\n\n", "Menu", "Menu", "Menu"]
    docs = [(k % 70 or None, t, "own", "own") for k, t in enumerate(texts)]
    first, second = docs[:40], docs[40:]
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    for min_chars in (1, 3):
        one = change_index(None, frame(first), min_docs=5, min_chars=min_chars)
        both = change_index(one, frame(second))
        assert cleaned(frame(docs), both) == plain(docs, 5, min_chars)
        back = change_index(both, frame(second), add=False)
        assert cleaned(frame(first), back) == plain(first, 5, min_chars)
        assert sorted(back.counts.collect()) == sorted(one.counts.collect())
        early = change_index(change_index(None, frame(second), add=False, min_docs=5, min_chars=min_chars), frame(docs))
        assert sorted(early.counts.collect()) == sorted(one.counts.collect())


def test_empty_table_and_own_columns(spark):
    none = spark.createDataFrame([], SCHEMA)
    index = change_index(None, none)
    assert drop_repeated_lines(none, index).count() == 0
    row = drop_repeated_lines(spark.createDataFrame([(1, None, "own", "mine")], SCHEMA), index).first()
    assert (row.text, row.id, row.n_lines, row.n_dropped) == ("", "mine", 1, 0)


def test_cuckoo_filter_keeps_what_was_added(spark):
    random.seed(5)
    held, cuckoo = Counter(), CuckooFilter()
    for _ in range(30_000):
        value = random.choice([random.randint(-(2**31), 2**31 - 1) or 1, random.randint(1, 3000)])
        if held[value] and random.random() < 0.5:
            held[value] -= 1
            cuckoo.remove(value)
        elif held[value] < 3:
            held[value] += 1
            cuckoo.add(value)
    slots = cuckoo.slots()
    assert Counter(v for v in slots if v) == +held
    asked = [*held, *(random.randint(1, 2**31 - 1) for _ in range(2000))]
    table = spark.createDataFrame([(v,) for v in asked], "value int").crossJoin(spark.createDataFrame([(slots,)], "slots array<int>"))
    found = {r.value for r in table.where(may_hold(table["slots"], table["value"])).select("value").collect()}
    assert found == set(+held) & set(asked)
