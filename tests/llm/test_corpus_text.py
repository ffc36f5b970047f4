"""Text operators against brute force on small invented texts."""

import os
import re
import zlib
from collections import Counter
from math import log10
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

pytest.importorskip("fraudmart.llm")
from fraudmart.llm import line_dedup, maxent_lm, mixing, packing, simhash, token_counts, toxicity, url_filter  # noqa: E402

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE = " ".join(f"shared{i}" for i in range(55))
TEXTS = [
    "The quick brown fox jumps over the lazy dog.\nIt's  done now.",
    None,
    "",
    "   \n\t ",
    "a",
    "Straße ÉCOLE 漢字 😀 'll've <|endoftext|> tail  \n",
    "the quick brown fox jumps over the lazy dog.\nIt's done now.",
    f"own line\n{PASSAGE}\nlast line",
    f"{PASSAGE}\nanother ending",
    "word " * 5000,
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


def definition(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def test_pieces_hold_every_token_once(documents):
    from tokenizers import Tokenizer

    source = definition("word_bpe_49k.json")
    pieces = packing.pack(documents, source, length=64).toPandas()
    tokenizer = Tokenizer.from_str(source)
    for doc_id, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids)
        assert [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(own.start, own.length, strict=True)] == own.ids_crc32.tolist()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 64
    assert packing.pack(documents.limit(0), source).count() == 0


def test_words_are_looked_up_once_for_many_texts():
    looked_up = Counter()

    class Watched(dict):
        def get(self, word, default=None):
            looked_up[word] += 1
            return super().get(word, default)

    encode = packing.WordTokenizer(definition("word_bpe_49k.json"))
    encode._known = Watched()
    # Invented texts; the last has white space outside ASCII and a separator that is part of a word.
    texts = ["one two one", None, " two\none ", "<|endoftext|>two", "one\u3000two\x1cone"]
    found = encode(pa.array(texts, pa.string()))
    expected = [encode._tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in found] == expected
    assert looked_up["one"] == looked_up["two"] == 1


def test_token_counts_equal_the_library(documents):
    from tokenizers import Tokenizer

    source = definition("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(source)
    found = {r["doc_id"]: r for r in token_counts.count_tokens(documents, source).collect()}
    for doc_id, text in enumerate(TEXTS):
        expected = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (found[doc_id]["n_tokens"], found[doc_id]["over_limit"]) == (expected, expected > 1024)
        assert found[doc_id]["n_bytes"] == len((text or "").encode())


def test_near_duplicates_and_texts_without_words_share_groups(documents):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(documents).collect()}
    assert [found[i]["component_id"] for i in (1, 2, 3)] == [1, 1, 1]
    assert found[2]["fingerprint"] == "0" * 16
    assert found[0]["component_id"] == found[6]["component_id"] == 0
    assert simhash.near_duplicates(documents.limit(0)).count() == 0


def test_one_row_of_each_near_duplicate_group_stays_whatever_its_id(spark):
    import corpus_pipeline

    one, two, three = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(None, one), (7, two), (7, two), (5, two), (None, two), (9, three), (9, three)]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == [(one, None), (two, 5), (three, 9)]


def test_links_equal_all_pairs_even_for_groups_over_the_limit(spark):
    random = np.random.default_rng(1)
    base = random.integers(0, 1 << 63, 20)
    flips = [sum(1 << int(b) for b in random.choice(63, n, replace=False)) for n in random.integers(0, 6, 300)]
    prints = sorted({int(base[i % 20]) ^ f for i, f in enumerate(flips)})
    rows = spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "print long, node long")
    near = {(i, j) for i, p in enumerate(prints) for j, q in enumerate(prints[:i]) if (p ^ q).bit_count() <= 3}

    def components(links):
        parent = list(range(len(prints)))

        def root(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for a, b in links:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
        return [root(i) for i in range(len(prints))]

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    found = simhash._links(rows, simhash.BLOCKS, 3, 4).collect()
    large = {r["a"] for r in found if r["b"] is None}
    fine = simhash._links(rows.where(rows["node"].isin(list(large))), simhash.FINE_BLOCKS, 3, None).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    links = [(r["a"], r["b"]) for r in [*found, *fine] if r["b"] is not None]
    assert large and components(links) == components(near)


def test_only_long_repeated_passages_are_deleted_from_the_later_document(documents):
    found = {r["doc_id"]: r for r in line_dedup.delete_repeated(documents).collect()}
    assert found[8]["text"] == "another ending" and found[8]["removed_lines"] == 1
    assert all(found[i]["text"] == TEXTS[i] for i in range(len(TEXTS)) if i != 8)
    assert found[8]["size"] == "extra"


def test_alignment_keeps_order_and_neighbours():
    earlier, later = ([(i, h) for i, h in enumerate(x)] for x in ([1, 2, 3, 9, 4, 5], [4, 1, 2, 3, 7, 5]))
    assert line_dedup.aligned_blocks(earlier, later) == [[(0, 1), (1, 2), (2, 3)], [(5, 5)]]


def test_passages_are_found_in_any_order_and_without_a_common_first_line(spark):
    one, two, three = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    texts = [f"{one}\nx", f"y\n{two}", f"{one}\n{two}\nz\n{PASSAGE}", f"{PASSAGE}\n{one}\n\n{two}\nown", f"{two}\n{three}", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r["text"] for r in line_dedup.delete_repeated(rows).orderBy("doc_id").collect()]
    assert found == [*texts[:3], "\nown", *texts[4:]]


def test_every_long_block_of_an_earlier_document_is_deleted(spark):
    # Invented lines of 1, 2 and 6 words; a passage has 6.
    lines = ["x", "y", "p q", "r s", "a b c d e f"]
    random = np.random.default_rng(4)
    texts = [[4, 0, 1], [0, 1, 4], [0, 2, 0, 3, 1, 1], [2, 0, 3, 1, 1], *[random.integers(0, 5, 9).tolist() for _ in range(60)]]
    rows = [(i, "\n".join(lines[x] for x in text)) for i, text in enumerate(texts)]
    found = line_dedup.delete_repeated(spark.createDataFrame(rows, "doc_id long, text string"), min_words=6).collect()
    blocks = set()
    expected = {}
    for i, text in enumerate(texts):
        spans = [(a, b) for a in range(len(text)) for b in range(a + 1, len(text) + 1) if sum(len(lines[x].split()) for x in text[a:b]) >= 6]
        gone = {at for a, b in spans if tuple(text[a:b]) in blocks for at in range(a, b)}
        expected[i] = "\n".join(lines[x] for at, x in enumerate(text) if at not in gone)
        blocks |= {tuple(text[a:b]) for a, b in spans}
    assert {r["doc_id"]: r["text"] for r in found} == expected


def test_mix_reaches_targets_with_whole_documents(spark):
    rows = [(i, "w " * (1 + i * 7 % 90), f"s{i % 4}" if i % 4 else None) for i in range(2000)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    total = mixed["size"].sum()
    by_source = mixed.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert abs(by_source.target.sum() - 1.5 * total) < 1e-6 * total
    assert ((by_source.taken - by_source.target).abs() <= 60).all()
    assert (mixed.taken % mixed["size"].clip(lower=1) == 0).all() and (mixed.taken <= 2 * mixed["size"]).all()


def test_base_score_and_known_tokens_follow_their_definition(documents):
    found = {r["doc_id"]: r for r in maxent_lm.score(documents).collect()}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {i: [*WORD.findall((t or "").translate(lower)), None] for i, t in enumerate(TEXTS)}
    counts = Counter(w for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in ws)
    for i, words in tokens.items():
        base = sum(log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in words)
        assert found[i]["base_score"] == pytest.approx(base)
        assert (found[i]["n_known"], found[i]["n_tokens"]) == (sum(w in counts for w in words), len(words))
        assert found[i]["score"] < 0


def _chained_texts(count, seed):
    """Invented texts of 3000 words, in which every word has three that follow it."""
    draw = np.random.default_rng(seed)
    word = draw.integers(3000, size=count)
    columns = [word]
    for _ in range(60):
        word = (word * 7 + 11 + draw.integers(3, size=count)) % 3000
        columns.append(word)
    return [" ".join(f"w{x}" for x in row) for row in np.column_stack(columns)]


def test_more_text_teaches_which_words_follow_which(spark):
    ids = [i for i in range(2400) if zlib.crc32(str(i).encode()) % 7 != 2]
    unseen = [i for i in range(2400) if i not in set(ids)][:100]
    texts = _chained_texts(1700, 5)

    def held_out_scores(size):
        rows = [*zip(ids[:size], texts), *zip(unseen, texts[1600:])]
        scores = maxent_lm.score(spark.createDataFrame(rows, "doc_id long, text string")).where("held_out")
        return scores.selectExpr("count(*)", "sum(score) / sum(n_tokens)", "sum(base_score) / sum(n_tokens)").first()

    few, many = held_out_scores(800), held_out_scores(1600)
    assert few[0] == many[0] == 100
    assert few[1] > few[2] and many[1] > many[2]
    assert many[1] > few[1] + 0.05


def test_weighed_words_of_a_cell_share_one_chance(spark):
    rows = [(i, " ".join(f"{a}{(i * 7 + j) % 23}x" for j, a in enumerate("abcabdaab"))) for i in range(60)]
    texts = spark.createDataFrame(rows, "doc_id long, text string").withColumn("text", F.col("text").cast("binary"))
    words = maxent_lm.count_words(texts).withColumn("cell", F.pmod("ending", F.lit(4))).cache()
    found = words.collect()
    totals = np.array([sum(r["n"] + 1 for r in found if r["cell"] == c) + 1 for c in range(4)])
    assert sum(r["n"] for r in found) == 600 and all(sum(s["n"] for s in r["seen"]) == r["n"] for r in found)
    weighed, sums = maxent_lm.weigh_words(words, totals)
    rows = weighed.collect()
    assert len({c for r in rows for c in r["weights"]}) > 20
    for context in range(maxent_lm.CONTEXTS):
        chances = 1 / totals  # of a word never seen
        for r in rows:
            chances[r["cell"]] += (r["n"] + 1) / totals[r["cell"]] * 10 ** r["weights"].get(context, 0.0)
        assert np.allclose(chances / 10 ** sums[:, context], 1)
    words.unpersist()


def test_chain_finds_toxic_texts_it_has_not_seen(spark):
    # Invented labels: "scoundrel" marks toxic texts, "xx" marks poor ones.
    rows = [(i, f"some plain words {'scoundrel' if i % 5 == 0 else ''} {'xx' if i % 3 == 0 else ''} n{i}", int(i % 3 == 0), int(i % 5 == 0)) for i in range(300)]
    data = spark.createDataFrame(rows, "doc_id long, text string, low_quality int, toxic int")
    chain = toxicity.fit_chain(data.where("doc_id < 200"))
    judged = toxicity.judge(data.where("doc_id >= 200"), chain).collect()
    assert all(r["is_toxic"] == bool(r["toxic"]) for r in judged)
    assert not any(r["is_toxic"] for r in toxicity.judge(data, toxicity.fit_chain(data.limit(0))).collect())


def test_chain_tells_repeated_signs_from_single_ones(spark):
    # Invented labels: every text has one form of "grumbl", toxic ones have five.
    forms = ["grumbler", "grumbling", "grumbled", "grumbles", "grumbly"]
    rows = [
        (i, " ".join([*(forms if i % 4 == 0 else [forms[i % 5]]), *(f"plain{chr(97 + (i * k) % 23)}" for k in range(1, 12))]), int(i % 4 == 0))
        for i in range(300)
    ]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    chain = toxicity.fit_chain(data.where("doc_id < 200"), ["toxic"])
    assert all(r["is_toxic"] == bool(r["toxic"]) for r in toxicity.judge(data.where("doc_id >= 200"), chain).collect())


def test_chain_learns_from_words_that_are_rarer_than_thousands_of_others(spark):
    # Invented labels: "scoundrel" marks toxic texts.
    letters = "abcdefghijklmnopqrstu"
    common = " ".join(f"{a}{b}{c}xx" for a in letters for b in letters for c in letters)
    data = spark.createDataFrame(
        [(i, f"{common} {'scoundrel' if i % 4 == 0 else ''}", int(i % 4 == 0)) for i in range(60)], "doc_id long, text string, toxic int"
    )
    judged = toxicity.judge(data, toxicity.fit_chain(data.where("doc_id < 40"), ["toxic"])).collect()
    assert all(r["is_toxic"] == bool(r["toxic"]) for r in judged)


def test_longest_rule_decides_before_the_list(spark):
    urls = {
        "https://a.EXAMPLE.org/es/1?x": ("example.org/es/", "block"),
        "http://example.org/en/12": ("example.org/en/1", "block"),
        "http://notexample.org/es/": ("org/", "allow"),
        "http://x.com/de/": ("com/de/", "block"),
        "http://x.com/en/listed/#top": (None, "block"),
        "http://x.com/en/other": (None, "allow"),
        "http://example.org": (None, "allow"),
        "no url": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    listed = spark.createDataFrame([("https://www.x.com/en/listed",), (None,)], "url string")
    for blocks in (1, 1 << 16):
        found = {r["url"]: (r["rule"], r["verdict"]) for r in url_filter.filter_urls(pages, listed, blocks=blocks).collect()}
        assert found == urls
