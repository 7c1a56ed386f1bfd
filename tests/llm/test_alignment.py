"""The alignment of two tokenizers against a token-by-token search."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from tidewatch.llm import alignment

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def brute(texts):
    """Rows by position in ``texts``, from the libraries' own tokens."""
    a_path, b_path = alignment.default_tokenizers()
    a, b = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    a.encode_special_tokens = True
    to_byte = alignment._plain_bytes()
    links, groups, rows = [], [], []
    for text in texts:
        whole = f" {text}".encode()
        ids = a.encode(f" {text}", add_special_tokens=False).ids if text else []
        sides = [[(i, bytes(to_byte[c] for c in a.id_to_token(i))) for i in ids], []]
        for i in b.encode(text or ""):
            piece = b.id_to_piece(i)
            sides[1].append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
        if not text or any(b"".join(t for _, t in side) != whole for side in sides):
            sides = [[], []]
        spans = []
        for side in sides:
            at, found = 0, []
            for i, token in side:
                found.append((i, at, at + len(token)))
                at += len(token)
            spans.append(found)
        links.append([(x[0], y[0]) for x in spans[0] for y in spans[1] if x[1] < y[2] and y[1] < x[2]])
        cuts = sorted({x[2] for x in spans[0]} & {y[2] for y in spans[1]})
        inside = [["," .join(str(i) for i, _, end in side if low < end <= high) for side in spans] for low, high in zip([0, *cuts], cuts)]
        groups.append(";".join("|".join(g) for g in inside))
        rows.append([len(spans[0]), len(spans[1]), len(cuts), len(links[-1])])
    counts, most = Counter(x for found in links for x in found), defaultdict(int)
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    for row, found, text in zip(rows, links, groups):
        row += [sum(counts[x] == most[x[1]] for x in found), sum(counts[x] for x in found)]
        row.append(hashlib.sha256(text.encode()).hexdigest() if text else "")
    return [tuple(r) for r in rows]


def test_alignment_matches_brute_force(spark, monkeypatch):
    stored = [r.text for r in spark.read.parquet(f"{TABLES}/documents.parquet").select("text").collect()]
    texts = [t and t[:600] for t in stored[:120]]
    texts += [None, "", " ", "\n\n", "a  b\t c", "漢字 😀 naïve", "x▁y", "<s> </s> <|endoftext|> <0x41>", "\x00\x01", "same"] + ["same"] * 5
    random_ = random.Random(7)  # made-up mixtures of scripts and signs
    texts += ["".join(random_.choices("ab  '.,1é漢\n▁😀", k=random_.randrange(40))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    expected = {(i, *row) for i, row in enumerate(brute(texts))}
    assert {tuple(r) for r in alignment.align_tokenizers(docs).collect()} == expected
    monkeypatch.setattr(alignment, "ROUND_PAIRS", 1500)  # several rounds give the same
    assert {tuple(r) for r in alignment.align_tokenizers(docs).collect()} == expected
    assert alignment.align_tokenizers(docs.limit(0)).count() == 0
