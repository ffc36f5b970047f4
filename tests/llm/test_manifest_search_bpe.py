"""Manifest, ranked search and byte-pair encoding against plain versions on small invented texts."""

import os
import random
import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from pathlib import Path

import pytest

pytest.importorskip("fraudmart.llm")
from pyspark.sql import functions as F  # noqa: E402

from fraudmart.llm import bpe, lexical, merkle  # noqa: E402

TEXTS = [
    "The quick brown fox jumps over the lazy dog. It's done",
    None,
    "",
    " \n\t ",
    "Straße ÉCOLE ΑΣ 漢字 😀 'll've <|endoftext|> tail\x1cend  \n",
    "The quick brown fox jumps over the lazy dog. It's done",
    "fox-fox FOX fox2 déjà",
    "word " * 5000 + "x" * 3000,
]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree_levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def siblings(levels, at):
    found = []
    for level in levels[:-1]:
        found += level[at ^ 1 : (at ^ 1) + 1]
        at //= 2
    return found


@pytest.mark.parametrize("run_bits", [1, 2, 10])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, run_bits):
    monkeypatch.setattr(merkle, "RUN_BITS", run_bits)
    groups = [None, "", "b", "é", "Z"]
    rows = [(i, groups[i * i % 5] if i < 40 else "big", f"text {i}" if i % 9 else None) for i in range(77)]
    rows += [rows[3], (None, "big", "no id"), (500, "alone", "x")]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(3)
    received = F.when(F.col("doc_id") % 5 == 0, F.lit("changed")).otherwise(F.col("text"))
    found = merkle.verify(table, ["doc_id", "text"], ["doc_id", received], group="lang", order="doc_id").collect()

    def leaf(row):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2])))

    names = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for name in names:
        own = sorted((r for r in rows if r[1] == name), key=lambda r: (r[0] is not None, r[0] or 0))
        trees[name] = tree_levels([leaf(r) for r in own]), own
    top = tree_levels([trees[n][0][-1][0] for n in names])
    expected = Counter()
    for at, name in enumerate(names):
        levels, own = trees[name]
        for i, row in enumerate(own):
            proof = digest(*siblings(levels, i), *siblings(top, at))
            verified = row[0] is None or row[0] % 5 != 0
            expected[row[0], leaf(row), levels[-1][0], top[-1][0], proof, verified] += 1
    assert Counter((r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"], r["verified"]) for r in found) == expected
    assert merkle.verify(table.limit(0), ["text"], ["text"], group="lang", order="doc_id").count() == 0


def plain_search(documents, items, k):
    find = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+").findall
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    terms = [(d, Counter(find((t or "").translate(lower)))) for d, t in documents]
    terms = [(d, c) for d, c in terms if c]
    n, total = len(terms), sum(c.total() for _, c in terms)
    df = Counter(t for _, c in terms for t in c)
    result = []
    for item, text in items:
        scores = []
        for doc, counts in terms:
            m = 75 + 25 * counts.total() * n // total
            score = sum(
                floor(1000 * log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
                for t in find((text or "").translate(lower))
                if t in counts
            )
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        result += [(item, i + 1, None if none else doc, -s) for i, (s, none, doc) in enumerate(sorted(scores)[:k])]
    return sorted(result, key=str)


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK_ROWS", 100)
    monkeypatch.setattr(lexical, "RUN_ROWS", 16)
    monkeypatch.setattr(lexical, "GROUP_BYTES", 400)  # several passes
    draw = random.Random(3)
    words = [f"w{int(draw.paretovariate(0.6))}" for _ in range(3000)]
    documents = [(i, " ".join(draw.choices(words, k=draw.randint(1, 40)))) for i in range(700)]
    documents += [*enumerate(TEXTS, 1000), (None, "w1 w2 rare"), documents[5]]
    items = [(i, " ".join(draw.choices(words, k=12))) for i in range(12)]
    items += [(90, None), (91, "FOX fox, unknown"), (92, "rare w1"), (None, "déjà")]
    table = spark.createDataFrame(documents, "doc_id long, text string").withColumn("size", F.lit("clash"))
    queries = spark.createDataFrame(items, "item_id long, text string")
    found = lexical.search(table.repartition(3), queries, k=5).collect()
    assert sorted(map(tuple, found), key=str) == plain_search(documents, items, 5)
    assert lexical.search(table.limit(0), queries).count() == 0
    assert lexical.search(table, queries.limit(0)).count() == 0


def test_ids_and_decoded_text_equal_the_library(spark):
    from tokenizers import Tokenizer

    source = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(source)
    draw = random.Random(5)
    alphabet = "aAbßÉé'sS tT́ İıΣς漢٣9.,!?\n\t\x1c\x85　_가\U0001f468‍"
    texts = TEXTS + ["".join(draw.choices(alphabet, k=draw.randint(1, 40))) for _ in range(2000)]
    table = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string").withColumn("ids", F.lit("clash"))
    rows = bpe.decode(bpe.encode(table, source), source).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        ids = tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe.encode(table.limit(0), source).count() == 0
