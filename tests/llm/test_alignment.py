"""Aligned tokenizers against a plain walk over every text, on small made-up rows."""

from __future__ import annotations

import hashlib
import json
import os
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stockledger.llm.alignment import align_tokenizers
from stockledger.llm.tokencounts import byte_letters

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")

TEXTS = ["The river runs past stones, and past the mill.", "The river runs past stones, and past the mill.", None, "", " ", "\n\n",
         "two  spaces\n\n  indented\tline \t end \r\nreturn;\r\n\r\n", "<|endoftext|> <s> </s> <0x0A> <unk>", "漢字かな交じり文と　空白", "naïve café 'S don’t it's",
         "a ▁ sign of its own", "x" * 3000, "\U0001F600\U0001F469‍\U0001F680 emoji\x00\x1c \x1d \x85   next", "1234567 89 3.14159", "tail   ",
         "the " * 40 + "end"]


def _expected() -> dict[int, tuple]:
    a, b = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    code = {c: k for k, c in enumerate(byte_letters())}
    with open(PATHS[0], encoding="utf-8") as file:
        tokens = {k: bytes(code[c] for c in t) for t, k in json.load(file)["model"]["vocab"].items()}

    def piece(k: int) -> bytes:
        p = b.id_to_piece(k)
        return bytes([int(p[3:5], 16)]) if b.is_byte(k) else p.replace("▁", " ").encode()

    found, often = {}, Counter()
    for doc, text in enumerate(TEXTS):
        whole = (" " + (text or "")).encode()
        sides = [[(k, tokens[k]) for k in a.encode(whole.decode(), add_special_tokens=False).ids],
                 [(k, piece(k)) for k in b.encode(text or "")]]
        if not text or any(b"".join(x for _, x in side) != whole for side in sides):
            continue
        spans = []
        for side in sides:
            at = 0
            spans.append([(k, at, at := at + len(x)) for k, x in side])
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        ends = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = ";".join("|".join(",".join(str(k) for k, _, e in side if low < e <= high) for side in spans)
                          for low, high in zip([0, *ends], ends, strict=False))
        found[doc] = (len(spans[0]), len(spans[1]), len(ends), links, groups)
        often.update(links)
    most = {b: max(n for (_, x), n in often.items() if x == b) for _, b in often}
    return {doc: (n_a, n_b, n, len(links), sum(often[p] == most[p[1]] for p in links), sum(often[p] for p in links), groups)
            for doc, (n_a, n_b, n, links, groups) in found.items()}


def test_alignment_equals_a_plain_walk(spark):
    rows = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(TEXTS)], "doc_id long, text string, groups string").repartition(3)
    want = _expected()
    assert set(range(len(TEXTS))) - set(want) == {2, 3, 10}
    found = {r.doc_id: tuple(r)[1:] for r in align_tokenizers(rows, *PATHS).collect()}
    assert found == {k: want.get(k, (0, 0, 0, 0, 0, 0, "")) for k in range(len(TEXTS))}
    digests = {r.doc_id: r.groups for r in align_tokenizers(rows, *PATHS, digest=True).collect()}
    assert digests == {k: hashlib.sha256(want[k][-1].encode()).hexdigest() if k in want else "" for k in range(len(TEXTS))}


def test_repeated_ids_and_an_empty_table(spark):
    rows = spark.createDataFrame([(1, "same"), (1, "same"), (None, "same"), (2, None)], "doc_id long, text string")
    found = sorted(align_tokenizers(rows, *PATHS).collect(), key=lambda r: (r.doc_id or 0, r.n_a))
    assert [(r.doc_id, r.n_a, r.count_sum) for r in found] == [(None, 1, 3), (1, 1, 3), (1, 1, 3), (2, 0, 0)]
    assert align_tokenizers(rows.filter("doc_id > 5"), *PATHS).count() == 0
