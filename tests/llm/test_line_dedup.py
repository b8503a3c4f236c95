from collections import Counter, defaultdict

from churnwise.llm.line_dedup import drop_repeated_lines

DOCS = "doc_id long, text string, line string, docs string"
MENU = "Home | Products | Prices | Contact | Imprint | Help"
WHITE = " \t\n\x0b\f\r"


def lower(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(WHITE))


def by_hand(rows, min_chars=40, min_docs=5):
    """Holders of every line by plain counting; -1 stands for a missing id."""
    holders = defaultdict(list)
    for doc_id, text in rows:
        for line in {lower(x) for x in (text or "").split("\n")}:
            holders[line].append(-1 if doc_id is None else doc_id)
    out = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        own = -1 if doc_id is None else doc_id
        keep = [x for x in lines if len(lower(x)) < min_chars or len(holders[lower(x)]) < min_docs or max(holders[lower(x)]) == own]
        out[doc_id, "\n".join(keep), len(lines), len(lines) - len(keep)] += 1
    return out


def found(spark, rows):
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS)
    out = drop_repeated_lines(docs)
    assert out.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    return Counter(map(tuple, out.collect()))


def test_shared_lines_stay_in_the_last_document_only(spark):
    # made-up documents
    rows = [(i, f"own text {i}\n  {MENU.upper() if i % 2 else MENU}\t\nend") for i in range(5)]
    got = found(spark, rows)
    assert got == by_hand(rows)
    assert got[0, "own text 0\nend", 3, 1] == 1
    assert got[4, f"own text 4\n  {MENU}\t\nend", 3, 0] == 1


def test_odd_documents(spark):
    accents = "É" * 39 + "x"  # only A-Z lose their case
    rows = [
        (None, MENU), (None, None), (1, ""), (2, "\n\n"), (3, f"{MENU}\n{MENU}\n{MENU}"), (3, f"{MENU}\n{MENU}\n{MENU}"), (4, "x" * 39),
        *[(i, f"{accents}\n{'short line'}\r\n{'z' * 41}") for i in range(5, 9)], (9, accents.lower() + "\n" + "z" * 41),
        (10, f"{MENU}\n{MENU}\nlast"), (10, f"{MENU}\nother"), (11, " " * 100_000 + "\n" * 50_000 + MENU[:20]),
    ]
    assert found(spark, rows) == by_hand(rows)


def test_lines_that_only_documents_without_id_hold_stay(spark):
    rows = [(None, f"{MENU}\n{i}") for i in range(6)]
    assert found(spark, rows) == by_hand(rows)


def test_no_documents(spark):
    assert not found(spark, [])
