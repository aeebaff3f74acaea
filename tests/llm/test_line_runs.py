import random

from tessera.llm.line_runs import remove_repeated_lines


def brute_force(rows, least):
    """Lines kept of (key, text), looking at every run of any length from every line on."""
    split = {i: [line for line in (t or "").split("\n") if line.strip()] for i, (_, t) in enumerate(rows)}
    order = sorted(split, key=lambda i: rows[i][0])
    first, gone = {}, set()
    for i in order:
        for at in range(len(split[i])):
            for end in range(at + 1, len(split[i]) + 1):
                run = tuple(split[i][at:end])
                if sum(map(len, run)) >= least:
                    if run in first:
                        gone |= {(i, x) for x in range(at, end)}
                    first.setdefault(run, (i, at))
    return {rows[i][0]: [line for x, line in enumerate(split[i]) if (i, x) not in gone] for i in split}


def test_matches_brute_force(spark):
    rng = random.Random(8)
    pool = ["a", "bb", "c c c", "a line of twenty chr", "this line alone is long enough to count as a run", "d", "e é"]
    rows = [(100 - i, "\n".join(rng.choice(pool + [f"unique {i} {j}"] * 2) for j in range(rng.randrange(14))))
            for i in range(40)]
    block = "\n".join(f"short {i}" for i in range(9))
    rows += [(500, block + "\nmiddle\n" + block), (501, "x\n" + block), (502, "a\n" * 40), (503, " \n\t\n")]
    df = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, line int")
    got = remove_repeated_lines(df, "doc_id", least_chars=30).collect()
    want = brute_force(rows, 30)
    assert {r.doc_id: [x for x in r.text.split("\n") if x.strip()] for r in got} == want
    assert all(r.lines_left == len(want[r.doc_id]) and r.line == 7 for r in got)
    assert next(r.text for r in got if r.doc_id == 503) == " \n\t\n"


def test_short_last_lines_go_with_their_run(spark):
    body = "a first line that is long enough to count\nshort\nand\nend."
    df = spark.createDataFrame([(1, body), (2, body), (3, body + "\nmore"), (4, "end.\nand")], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.lines_left) for r in remove_repeated_lines(df, "doc_id").collect()}
    assert got == {1: (body, 4), 2: ("", 0), 3: ("more", 1), 4: ("end.\nand", 2)}


def test_odd_rows(spark):
    long = "one line that is certainly long enough"
    df = spark.createDataFrame([(3, long), (None, long), (2, None), (4, ""), (3, long)], "doc_id long, text string")
    got = sorted(((r.doc_id or 0), r.text) for r in remove_repeated_lines(df, "doc_id").collect() if r.text is not None)
    assert got == [(0, long), (3, ""), (3, ""), (4, "")]
    assert remove_repeated_lines(df.limit(0), "doc_id").count() == 0
