"""Token files against the tokeniser on whole texts, odd rows included.  All texts are invented."""

import random

import numpy as np

from streamgate.llm import token_files
from streamgate.session import new_run_dir


def test_blocks_return_their_ids():
    random.seed(1)
    for top in (0, 1, 200, 49_407, 2**32 - 1):
        for n in (1, 2, 100, 4096):
            ids = np.array([random.choice([random.randint(0, top), random.randint(0, top) // 1000 + 3]) for _ in range(n)], np.uint64).astype(np.uint32)
            data = b"xyz" + token_files.pack_block(ids, share=random.choice([0, 0.5, 0.95, 1]))
            assert (token_files.unpack_block(data, 3) == ids).all()
    skewed = np.where(np.arange(1024) % 50 == 0, 40_000, np.arange(1024) % 16)
    assert len(token_files.pack_block(skewed)) < 1024 * 4 / 8 + 6 * 21 + 10


def test_encoder_equals_library():
    encoder = token_files.word_encoder(token_files.word_vocabulary())
    random.seed(2)
    parts = ["'", "s", "E", " ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", "\u2003", "word", " Word", "23", "!", "é", "e\u0301", "\u0301", "中", "'ll", "Σ", "ΑΣ", "İ", "²", "\U0001f600"]
    plain = [chr(c) for c in range(1, 256)] + ["'ll", "'S", " a", " É"]
    for signs in (parts, plain, plain[31:126], [*parts, "\0", "<|endoftext|>"]):
        for _ in range(8_000):
            text = "".join(random.choice(signs) for _ in range(random.randrange(30)))
            assert encoder.encode(text).tolist() == encoder.library.encode(text, add_special_tokens=False).ids


def test_files_hold_all_documents_in_order(spark):
    random.seed(3)
    words = ["cat", "House", "over", "running", "42", "!"]
    rows = [(i * 7 % 101, " ".join(random.choices(words, k=random.randrange(300))), -1) for i in range(101)]
    rows += [(None, "no id", 0), (5, "again", 0), (5, "again", 0), (200, None, 0), (201, "x" * 60_000, 0), (202, " \n", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, first int").repartition(5)
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(df, token_files.word_vocabulary(), path, page_ids=900)
    got = token_files.read_documents(spark, path).orderBy("start").collect()

    assert [r["doc_id"] for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    tokenizer = token_files.word_encoder(token_files.word_vocabulary()).library
    encoded = sorted((r[0] or 0, [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1]) for r in rows if r[0] is not None)
    read = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in got]
    assert sorted(read[1:]) == encoded
    assert [r["start"] for r in got] == np.cumsum([0, *(r["n_tokens"] for r in got)])[:-1].tolist()
    everything = [i for _, ids in read for i in ids]
    for start, end in ((0, 10), (2_000, 9_000), (len(everything) - 5, len(everything) + 9), (7, 7)):
        assert token_files.read_positions(spark, path, start, end).tolist() == everything[start:end]


def test_empty_table_gives_no_documents(spark):
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), token_files.word_vocabulary(), path)
    assert token_files.read_documents(spark, path).count() == 0
