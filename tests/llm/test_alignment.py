import hashlib
import os
from collections import Counter

import pytest

from loadwright.llm.alignment import align_documents, aligned_documents

FIRST, SECOND = (os.path.join(os.environ["TOKENIZER_DIR"], name)
                 for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def token_tables():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(FIRST)
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=SECOND)
    shown = {}
    for byte in range(256):
        plain = 33 <= byte < 127 or 161 <= byte < 173 or byte >= 174
        shown[chr(byte) if plain else chr(256 + sum(1 for c in shown.values() if c[1]))] = (
            byte, not plain)
    return first, second, {char: byte for char, (byte, _) in shown.items()}


def brute_force(docs):
    """Whole texts, all pairs of tokens, one document at a time."""
    first, second, shown = token_tables()

    def piece(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    def placed(ids, token):
        out, at = [], 0
        for i in ids:
            out.append((i, at, at + len(token(i))))
            at = out[-1][2]
        return out, b"".join(map(token, ids))

    aligned, held = [], Counter()
    for doc_id, text in docs:
        a, raw_a = placed(first.encode(f" {text}", add_special_tokens=False).ids,
                          lambda i: bytes(shown[c] for c in first.id_to_token(i)))
        b, raw_b = placed(second.encode(text or ""), piece)
        if not text or not raw_a == raw_b == f" {text}".encode():
            aligned.append((doc_id, [], [], [], []))
            continue
        links, start = [], 0
        for i, x, y in a:
            while b[start][2] <= x:
                start += 1
            at = start
            while at < len(b) and b[at][1] < y:
                links.append((i, b[at][0]))
                at += 1
        cuts = sorted({y for *_, y in a} & {y for *_, y in b})
        groups, i, j = [], 0, 0
        for cut in cuts:
            own = [], []
            while i < len(a) and a[i][2] <= cut:
                own[0].append(str(a[i][0]))
                i += 1
            while j < len(b) and b[j][2] <= cut:
                own[1].append(str(b[j][0]))
                j += 1
            groups.append("|".join(map(",".join, own)))
        held.update(set(links))
        aligned.append((doc_id, a, b, groups, links))
    best = Counter()
    for (i, _), n in held.items():
        best[i] = max(best[i], n)
    return Counter((doc_id, len(a), len(b), len(groups), len(links),
                    sum(held[link] == best[link[0]] for link in links), sum(held[k] for k in links),
                    hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")
                   for doc_id, a, b, groups, links in aligned)


def collected(df):
    return Counter(tuple(r) for r in df.select(COLUMNS).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_match_brute_force(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()
    assert collected(aligned_documents(spark, path)) == brute_force(docs)


def test_odd_texts(spark):
    # made-up texts: control strings, odd white space, marks, a piece sign, repeated and missing rows
    texts = ["a", " ", "\n", "  two  spaces ", "end ", " start", "a \n b\n\nc\td", "<s> </s> <0x41>",
             "<|endoftext|> x<|endoftext|>", "a▁b", "ok word a▁b", "no break   here",
             "é é  wide　 x 　", "한국어 中文 , . 'll don't we've", "\x00 \x1f x\x7f",
             "🙂 🙂🙂 a🙂 b", "it's   it's", "  \u0085 x", "x" * 3000, "long word " * 9000,
             "“quoted” text – dash … end", "1 2 34 567 8,9", None, None, "", "a", "a"]
    docs = [(i % 21 or None, text) for i, text in enumerate(texts)]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr(
        "*", "1 AS digest", "2 AS chunk", "3 AS n_a")
    assert collected(align_documents(table, FIRST, SECOND)) == brute_force(docs)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_documents(docs, FIRST, SECOND).count() == 0
