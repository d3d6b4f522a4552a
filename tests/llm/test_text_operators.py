"""Text operators against brute-force versions on small rows, odd ones included.  All texts and numbers are invented."""

import collections
import hashlib
import os
import random
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamgate.llm import byte_bpe, exact_dedup, language_id, licences, line_dedup, near_duplicates, packing, personal_data, vector_search
from streamgate.session import stored

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row long, node string"


def docs(spark, texts, **columns):
    """A table of documents with columns whose names the operators use for themselves."""
    rows = [(i, t, "en", f"s{i % 12}", len(t or ""), -1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def words(n, seed):
    random.seed(seed)
    return ["".join(random.choice("abcdefgh") for _ in range(random.randint(2, 8))) for _ in range(n)]


def odd_texts():
    return [None, "", " \n", "One", "one", "ONE", "É", "é", "x" * 50_000, " ".join(words(3000, 1)), "\U0001f600 a", "one"]


def test_exact_groups_compare_whole_texts(spark):
    texts = odd_texts() + ["abc def"] * 40
    for table_bytes in (1 << 20, 1):  # the small table sends texts through many levels
        got = {r["doc_id"]: r for r in exact_dedup.exact_groups(docs(spark, texts[: 60 if table_bytes > 1 else 14]), table_bytes=table_bytes).collect()}
        norm = {i: re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for i, t in enumerate(texts) if i in got}
        for i, row in got.items():
            same = [j for j in norm if norm[j] == norm[i]]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (max(same), len(same), i == max(same))
            assert row["text_sha256"] == hashlib.sha256(norm[i].encode()).hexdigest()


def test_exact_groups_keep_one_of_repeated_and_null_ids(spark):
    df = spark.createDataFrame([(None, "a"), (None, "a"), (3, "b"), (3, "b")], "doc_id long, text string")
    kept = exact_dedup.exact_groups(df).where("kept").collect()
    assert sorted((r["doc_id"] or 0, r["group_size"]) for r in kept) == [(0, 2), (3, 2)]


@pytest.mark.parametrize("width,percent,points", [(3, 90, 2000), (5, 80, 2000), (3, 90, 3)])
def test_similar_groups_equal_brute_force(spark, width, percent, points):
    texts = odd_texts()
    for seed in range(4):
        base = words(60 + 40 * seed, seed)
        for copy in range(12):
            changed = list(base)
            for _ in range(copy // 3):
                changed[random.randrange(len(base))] = "changed%d" % random.randrange(99)
            texts.append(" ".join(changed))
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} if w else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = near_duplicates.similar_groups(docs(spark, texts), width=width, percent=percent, tree_points=points).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(sets[i]), root[i]) for i in range(len(texts))}


def test_a_shared_passage_does_not_make_texts_meet(spark, monkeypatch):
    written, stored = {}, near_duplicates.stored

    def counted(df, name):
        rows = stored(df, name)
        written[name] = rows.count()
        return rows

    monkeypatch.setattr(near_duplicates, "stored", counted)
    passage = [f"{word}-within-the-passage" for word in words(60, 99)]
    texts = [" ".join(passage + words(150, seed)) for seed in range(30)]
    got = near_duplicates.similar_groups(docs(spark, texts)).collect()
    assert {r["doc_id"] for r in got} == {r["component_id"] for r in got} == set(range(30))
    assert written["trees"] == 0


def test_languages(spark):
    known = {"en": "the cat and the dog are with them in this house", "de": "der hund und die katze sind nicht in dem haus"}
    train = spark.createDataFrame([(i, t, l) for i, (l, t) in enumerate(known.items())], "doc_id long, text string, lang string")
    samples = language_id.language_samples(train)
    got = language_id.identify_languages(docs(spark, ["The dog and the cat are in this", "Die katze und der hund sind", None, "", "12 !!"]), samples).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in got] == ["en", "de", "und", "und", "und"] and all(0 <= r["score"] <= 1 for r in got)


def test_widespread_lines_go_and_copies_stay(spark):
    copied = "A whole text that many sites carry"
    texts = [f"Menu\n{' '.join(words(20, i))}\n\nend {i}" for i in range(12)] + [copied] * 12 + [None, ""]
    got = [r["text"] for r in line_dedup.drop_widespread_lines(docs(spark, texts)).orderBy("doc_id").collect()]
    assert got == [None if t is None else t.replace("Menu\n", "") for t in texts]


def test_short_pages_lose_boilerplate_longer_than_their_own_text(spark):
    notice = "A notice that is much longer than the text of most pages around it"
    texts = [f"{notice}\nown {i}" for i in range(12)] + [notice, f"{notice}\n\n"]
    got = [r["text"] for r in line_dedup.drop_widespread_lines(docs(spark, texts)).orderBy("doc_id").collect()]
    assert got == [f"own {i}" for i in range(12)] + texts[12:]


def test_edited_copies_keep_their_lines_and_menus_go(spark):
    story = [" ".join(words(12, i)) for i in range(8)]
    copies = ["\n".join(story)] * 12
    for i in range(60):  # a long line replaces each line in some copies
        copies.append("\n".join(" ".join(words(200, 50 + i)) if i % 8 == k else line for k, line in enumerate(story)))
    pages = [f"Home\nAbout us\nContact\n{' '.join(words(40, 100 + i))}\nown {i}" for i in range(12)]
    got = [r["text"] for r in line_dedup.drop_widespread_lines(docs(spark, copies + pages)).orderBy("doc_id").collect()]
    assert got == copies + [page.replace("Home\nAbout us\nContact\n", "") for page in pages]


def test_personal_spans_equal_patterns():
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    random.seed(5)
    parts = ["1", "20", "00", ".", "@", "-", " ", "+", "a", "b.c", "(", "é", "192.168.1.1", "\n", "4111 1111 1111 1111"]
    for _ in range(20_000):
        text = "".join(random.choice(parts) for _ in range(random.randrange(20)))
        want = [(k, *m.span()) for k, (p, ok) in patterns.items() for m in re.finditer(p, text) if ok(m[0])]
        assert [s for s in personal_data.find_spans(text) if s[0] in patterns] == want
    assert personal_data.find_spans("pay 4111 1111 1111 1111 now") == [("card", 4, 23)]


def test_masking_keeps_other_columns(spark):
    got = personal_data.mask_personal_data(docs(spark, ["mail a@b.org now", None])).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == ["mail [EMAIL] now", None] and got[0]["node"] == "x"


def test_tree_encoding_equals_whole_encoding(spark):
    encoder = byte_bpe.encoding(byte_bpe.rank_file())
    random.seed(6)
    parts = ["'", "r", "e", " ", "  ", "\n", "word", " word", "23", "!", "é", "中", "'ll", "\x1c", "²", "\U0001f600"]
    for _ in range(5_000):
        text = "".join(random.choice(parts) for _ in range(random.randrange(40)))
        ids = byte_bpe.encode_tree(encoder, text, leaf=random.choice([1, 3, 8]))
        assert ids.tolist() == encoder.encode_ordinary(text) and byte_bpe.decode_tree(encoder, ids, leaf=4) == text.encode()
    texts = odd_texts()
    back = byte_bpe.decode_ids(byte_bpe.encode_texts(docs(spark, texts), byte_bpe.rank_file()), byte_bpe.rank_file())
    assert {r["doc_id"]: bytes(r["decoded"]) for r in back.collect()} == {i: (t or "").encode() for i, t in enumerate(texts)}


def test_packing_places_every_piece_once(spark):
    from tokenizers import Tokenizer

    texts = odd_texts() + [" ".join(words(n, n)) for n in range(1, 400, 9)] + ["<|endoftext|> a"]
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    lengths = {i: len(own.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    for most in (200_000, 7):
        rows = packing.pack_documents(docs(spark, texts), packing.vocabulary_file(), most=most).toPandas()
        assert rows.groupby("doc_id").length.sum().to_dict() == lengths
        for _, one in rows.sort_values("offset").groupby("sequence_id"):
            assert one.length.sum() <= 2048 and (one.offset.to_numpy() == np.cumsum([0, *one.length[:-1]])).all()
        assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 2048) + (1 if most > 7 else 3)


def test_vector_search_equals_brute_force(spark):
    random.seed(7)
    made = [(i, [random.uniform(-1, 1) for _ in range(6)]) for i in range(300)] + [(i, [0.5] * 6) for i in range(300, 400)]
    odd = [(400, None), (401, [None] * 6), (402, [float("nan")] * 6), (403, []), (404, [0.1, 0.2])]
    df = spark.createDataFrame(made + odd, "vec_id long, embedding array<float>")
    df = df.select("vec_id", vector_search.whole_components(F.col("embedding")).alias("vector"))
    got = vector_search.largest_inner_products(df, df.where("vec_id % 50 = 0"), pivots=5, page_rows=16, query_block=3).collect()
    vectors = {i: np.floor(np.float32(v).astype(float) * 256).astype(int) for i, v in made}
    want = []
    for q in range(0, 400, 50):
        best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:5]
        want += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_licences(spark):
    texts = ["Some prose here.\nReleased under the MIT License.\nMore", "The driver was licensed to drive.", None, "", "all rights reserved"]
    got = licences.find_licences(docs(spark, texts)).collect()
    assert sorted((r["doc_id"], r["paragraph"], r["family"], r["confirmed"]) for r in got) == [(0, 1, "MIT", True), (4, 0, "All rights reserved", True)]


def test_wrapped_licences(spark):
    long_notices = [(family, notice) for family, notice in licences.NOTICES if len(notice) > 100]
    texts = ["Some prose here.\n" + "\n".join(f" * {line}" for line in textwrap.wrap(notice, width)) + "\nMore" for _, notice in long_notices for width in (30, 70)]
    texts.append("Released under the MIT License.\nLicensed under CC BY 4.0.")
    got = licences.find_licences(docs(spark, texts)).where("confirmed").collect()
    want = [(i, 1, long_notices[i // 2][0]) for i in range(len(texts) - 1)] + [(len(texts) - 1, 0, "MIT"), (len(texts) - 1, 1, "CC-BY")]
    assert sorted((r["doc_id"], r["paragraph"], r["family"]) for r in got) == want


def _shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(blocks.size()) if (name := blocks.apply(i).getName()).startswith("shuffle_")}


def test_written_steps_leave_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    assert stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "sevens").count() == 7
    left = {name for name in _shuffle_files(spark) - before if name.endswith(".data")}
    assert len(left) <= 1  # of the count just above
