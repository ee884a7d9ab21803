import hashlib

from textlens.llm import merkle


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def record(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """Root of a list of digests and each one's steps: the siblings on its left and right, level by level."""
    paths, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(above):
            run = at // 16 * 16
            paths[i].append((nodes[run:at], nodes[at + 1:run + 16]))
        nodes = [h(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        above = [at // 16 for at in above]
    return nodes[0], paths


def brute_force(rows):
    leaves = {}
    for source, i, text, copy in rows:
        leaves.setdefault(source, []).append((i, record(i, source, text), record(i, source, copy)))
    sources = sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for _, leaf, _ in sorted(leaves[s])]) for s in sources}
    root, upper = tree([trees[s][0] for s in sources])
    out = {}
    for s, up in zip(sources, upper):
        for (i, leaf, copy), path in zip(sorted(leaves[s]), trees[s][1]):
            steps, folded = path + up, copy
            for left, right in steps:
                folded = h(*left, folded, *right)
            out[i] = (leaf, trees[s][0], root, h(*[d for left, right in steps for d in left + right]), folded, folded == root)
    return out


def audit(spark, rows):
    table = spark.createDataFrame([(*r, "x") for r in rows], "source string, doc_id long, text string, copy string, tree string").repartition(7)
    return merkle.audited(table, ["doc_id", "source", "text"], {"text": "copy"})


def test_manifest_against_brute_force(spark):
    sizes = {"hot": 4400, None: 17, "": 1, "é": 16, "a": 257, "z": 33, "Z": 2}
    sizes |= {f"s{i}": 1 for i in range(15)}
    rows, number = [], 10**6
    for source, size in sizes.items():
        for _ in range(size):
            number -= 7
            text = [None, "", "Ünicode\n", f"Text {number}", "long " * 9000][number % 5 if number % 50 else 4]
            rows.append((source, number, text, (text or "x").lower() if number % 5 == 3 else text))
    got = {r.doc_id: tuple(r)[1:] for r in audit(spark, rows).collect()}
    assert got == brute_force(rows)
    assert 0 < sum(not r[-1] for r in got.values()) < len(got)


def test_one_row_no_rows_and_repeated_rows(spark):
    one = [("s", 1, "text", "text")]
    (row,) = audit(spark, one).collect()
    assert row.leaf == row.subroot == row.root and row.verified and row.proof_sha256 == h()
    assert audit(spark, one).limit(0).collect() == [] and audit(spark, []).collect() == []
    same = audit(spark, one * 40 + [("s", None, "text", "text")]).collect()
    assert len(same) == 41 and all(r.verified for r in same) and len({r.root for r in same}) == 1
