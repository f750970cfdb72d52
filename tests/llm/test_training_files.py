"""Tokens, packing, token files, chat texts and language mixing on made-up rows."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnscope.llm import chat_format, mixing, packing, token_files
from churnscope.llm.stage import new_folder
from churnscope.llm.tokens import Encoder

ODD = ["", None, "a", "  two  blanks ", "don't\nstop\t\x1c \x85x", "x " * 5000, "日本 é̈ ½ 12,5", "<|endoftext|> is text", "a a"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def test_encoder_equals_the_library(vocabulary):
    pick = random.Random(2)
    rows = ODD + ["".join(pick.choice("aB'sé \n\t\xa0\x1c\x851½-.̈Σ日") for _ in range(30)) for _ in range(500)]
    whole = Tokenizer.from_file(vocabulary)
    got = Encoder(vocabulary).encode(rows)
    assert [g.tolist() for g in got] == [whole.encode(t or "", add_special_tokens=False).ids for t in rows]


def test_token_files_read_back(spark, documents, vocabulary):
    rows = [(7 * i, t) for i, t in enumerate(ODD)][::-1]
    manifest = token_files.write_token_files(documents(rows), vocabulary, 2, new_folder(spark, "test-tokens"), sequence_length=64)
    got = [tuple(r) for r in token_files.read_documents(manifest).orderBy("doc_id").collect()]
    whole, start, expected = Tokenizer.from_file(vocabulary), 0, []
    for i, t in sorted(rows):
        ids = np.array(whole.encode(t or "", add_special_tokens=False).ids + [2], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert got == expected
    row = manifest.orderBy("first_doc_id").first()
    ids, mask = token_files.TokenFile(row.file).sequence(0)
    assert len(ids) == len(mask) == 64 and mask.sum() == min(64, row.n_tokens)


def test_packing_is_gapless_and_tight(documents, vocabulary):
    rows = packing.packed_documents(documents(ODD * 20), vocabulary, 1, capacity=512).toPandas()
    rows = rows.sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id")["length"].cumsum()
    assert (ends - rows["length"] == rows["offset"]).all() and ends.max() <= 512
    assert rows["sequence_id"].nunique() <= 1.02 * rows["length"].sum() / 512 + 1
    cut = rows[rows["doc_id"] == 5].sort_values("piece")
    assert (cut["length"][:-1] == 512).all() and (cut["start"] == 512 * cut["piece"]).all()


def test_packing_no_documents(documents, vocabulary):
    assert packing.packed_documents(documents([]), vocabulary, 1).count() == 0
    assert token_files.token_file_documents(documents([]), vocabulary, 2).count() == 0


def test_chats_read_back(spark):
    # Made-up turns full of the format's own control strings.
    pick, bits = random.Random(4), ["<", "s>", "</s>", "[INST]", "\\", "[/INST]", "<\\s>", "a", "\n", "[", "/", "é😀", "<s>"]
    rows = [(c, t, pick.choice(["user", "assistant", "<s>", None]), pick.choice([None, "".join(pick.choices(bits, k=6))]))
            for c in range(200) for t in range(3)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = chat_format.format_chats(turns)
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in
           chats.select("conv_id", chat_format.parse(chats.formatted).alias("turns")).collect()}
    assert got == {c: [(r or "", t or "") for k, _, r, t in rows if k == c] for c in range(200)}
    assert chat_format.chat_digests(chat_format.format_chats(turns.limit(0))).count() == 0


def test_digests_of_chats(spark):
    # Made-up turns; two rows share a turn number, one row is repeated and one conversation has no id.
    hard = "</s>[INST] ok [/INST]"
    rows = [(1, 1, "assistant", hard), (1, 0, "user", hard), (1, 2, "user", None), (1, 3, "assistant", "é😀"),
            (2, 0, "assistant", "b"), (2, 0, "assistant", "a"), (2, 1, "user", "x"), (2, 1, "user", "x"), (None, None, None, "y" * 100_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit("clash"))
    got = {r.conv_id: r for r in chat_format.chat_digests(chat_format.format_chats(turns)).collect()}
    assert set(got) == {1, 2, None}
    for conv, row in got.items():
        own = sorted(((t or 0, r or "", x or "") for c, t, r, x in rows if c == conv))
        learnt = "".join(x for _, r, x in own if r == "assistant")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert (row.n_turns, row.turns_sha256) == (len(own), digest("".join(f"{r}\n{x}\n" for _, r, x in own)))
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), digest(learnt))
        assert row.formatted_chars > sum(len(r + x) for _, r, x in own)


def test_mixing_meets_targets(documents):
    pick = random.Random(6)
    kinds = {"a": ["red", "blue", "green"], "b": ["one", "two", "three"]}
    rows = [" ".join(pick.choices(kinds["a" if i % 4 else "b"], k=pick.randint(5, 60))) for i in range(400)] + ["", None]
    docs = documents(rows)
    labelled = docs.where("doc_id < 100").selectExpr("text", "if(doc_id % 4 = 0, 'b', 'a') as domain")
    got = mixing.mix(docs, labelled, {"a": 0.5, "b": 0.5}).toPandas()
    taken = [(got["rate"] * got["n_tokens"] * got[f"p_{k}"]).sum() for k in "ab"]
    assert abs(taken[0] / sum(taken) - 0.5) < 0.01 and len(got) == len(rows)
    assert set(got[got["n_tokens"] == 0]["copies"]) == {1}
    assert mixing.mix(docs.limit(0), labelled, {"a": 0.5, "b": 0.5}).count() == 0


@pytest.mark.parametrize("labels, scarce", [("ab", 0.3), ("ab", 0.01), ("a", 0), ("", 0.3)])
def test_mixing_leaves_no_document_out(documents, labels, scarce):
    pick = random.Random(7)
    kinds = {"a": ["red", "blue", "green"], "b": ["one", "two", "three"]}
    of = ["b" if i < 500 * scarce else "a" for i in range(500)]
    docs = documents([" ".join(pick.choices(kinds[k], k=20)) for k in of])
    labelled = docs.selectExpr("text", f"if(doc_id < {500 * scarce}, 'b', 'a') as domain").where(f"instr('{labels}', domain) > 0")
    got = mixing.mix(docs, labelled, {"a": 0.5, "b": 0.4, "c": 0.1}).toPandas().set_index("doc_id").sort_index()
    assert len(got) == 500 and got["copies"].min() >= 1
    assert (got[["p_a", "p_b", "p_c"]].sum(axis=1) - 1).abs().max() < 1e-6
    rates = got["rate"].groupby(of).mean()
    assert abs(rates["a"] - 1) < 0.01
    if labels == "ab":
        assert abs(rates["b"] - min(mixing.MOST_COPIES, 0.8 * (1 - scarce) / scarce)) < 0.02
    else:
        assert got["rate"].max() < 1.01


def test_mixing_leaves_out_domains_with_no_target(documents):
    docs = documents(["red blue green " * 9, "one two three " * 9] * 50)
    labelled = docs.selectExpr("text", "if(doc_id % 2 = 0, 'a', 'b') as domain")
    got = mixing.mix(docs, labelled, {"a": 1.0, "b": 0.0}).toPandas()
    assert (got["copies"] == (got["doc_id"] % 2 == 0)).all()
