"""The digest tree against a plain version. All rows are made up."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from fareline.llm import manifest
from fareline.llm.manifest import prove_rows, row_digest

ROWS = "doc_id long, source string, text string, node string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest("".join(found[-1][i:i + 3])) for i in range(0, len(found[-1]), 3)])
    return found


def path(tree, at):
    for level in tree[:-1]:
        first = at // 3 * 3
        yield "".join(level[first:at]), "".join(level[at + 1:first + 3])
        at //= 3


def expected(rows, today):
    sources = sorted({row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted(row for row in rows if row[1] == source) for source in sources]
    trees = [levels([leaf(*row[:3]) for row in group]) for group in groups]
    top = levels([tree[-1][0] for tree in trees])
    for place, (group, tree) in enumerate(zip(groups, trees)):
        for at, row in enumerate(group):
            steps = [*path(tree, at), *path(top, place)]
            folded = leaf(*row[:2], today(row[2]))
            for before, after in steps:
                folded = digest(before + folded + after)
            yield (row[0], tree[0][at], tree[-1][0], top[-1][0],
                   digest("".join(a + b for a, b in steps)), folded, folded == top[-1][0])


def proven(spark, rows):
    table = spark.createDataFrame(rows, ROWS).withColumns({
        "leaf": row_digest(a="doc_id", b="source", c="text"),
        "today": row_digest(a="doc_id", b="source", c=F.replace("text", F.lit("\n"), F.lit("")))})
    return prove_rows(table, "source", "doc_id", "leaf", "today")


def test_proofs_equal_a_plain_tree(spark, monkeypatch):
    # Short links, so that small trees need several rounds of climbing.
    monkeypatch.setattr(manifest, "_SPAN", 2)
    monkeypatch.setattr(manifest, "_RUN", 9)
    rng = random.Random(1)
    texts = [None, "", "é\n" * 2000, "a\nb", "ab", "\n"]
    sizes = {None: 3, "": 1, "hot": 250, "é": 10, "z": 27, "Z": 28}
    rows = [(rng.randrange(10 ** 9) * 100 + i, source, rng.choice(texts), "own")
            for i, (source, n) in enumerate(sizes.items()) for _ in range(n)]
    found = {tuple(row)[0]: row for row in proven(spark, rows).collect()}
    assert len(found) == len(rows)
    for doc_id, *values in expected(rows, lambda t: t and t.replace("\n", "")):
        row = found[doc_id]
        assert [row.leaf, row.subroot, row.root, row.proof_sha256, row.folded_root,
                row.verified] == values
        assert row.node == "own"


def test_single_rows_repeated_rows_and_empty_tables(spark):
    only = proven(spark, [(1, None, "x", None)]).first()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.verified
    assert only.proof_sha256 == digest("")
    repeated = proven(spark, [(1, "a", "x", None)] * 3 + [(None, "a", "x\n", None)]).collect()
    assert [row.verified for row in sorted(repeated, key=lambda r: r.doc_id or 0)] == [
        False, True, True, True]
    assert proven(spark, []).count() == 0
