"""Token ids of a byte-level BPE tokenizer file, for use inside Spark's Python workers."""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
import tiktoken

#: The split pattern of byte-level BPE tokenizers, without its look-ahead, which
#: only matters where white space follows white space and is slow to match.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
SPLIT_SPACES = SPLIT.removesuffix(r"\s+") + r"\s+(?!\S)|\s+"
#: Unicode white space, in runs too long for a look-ahead, which keeps every character of a run on a stack.
LONG = 10_000
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG)
#: Name of the tokenizer file that the jobs use by default.
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Ends every document.
END_ID = 1


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or by default the tokenizer file in the folder named by ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


@functools.lru_cache(maxsize=2)
def _encodings(path: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    byte, special = _byte_alphabet(), {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tuple(tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)
                 for name, pattern in (("plain", SPLIT), ("spaces", SPLIT_SPACES)))


def encode(text: str | None, path: str) -> np.ndarray:
    """Ids of ``text`` (null: empty) followed by ``END_ID``, as unsigned 32-bit integers.

    ``path`` names the tokenizer's JSON file, which every node must have.
    The string of an added token, such as ``<|endoftext|>``, has that token's id.
    Texts of any length are encoded whole, also those with millions of blanks in a row.
    """
    plain, spaces = _encodings(path)
    text, at, ids = text or "", 0, []
    for run in LONG_SPACE.finditer(text) if len(text) >= LONG else ():
        # the last blank before a word belongs to the word
        alone = run.end() == len(text) or text.startswith(tuple(plain.special_tokens_set), run.end())
        end = run.end() if alone else run.end() - 1
        ids += [encode(text[at:run.start()], path)[:-1], plain.encode(text[run.start():end])]
        at = end
    rest = text[at:]
    encoding = spaces if re.search(r"\s\s", rest) else plain
    ids.append([*encoding.encode(rest, allowed_special="all"), END_ID])
    return np.concatenate([np.asarray(part, dtype="<u4") for part in ids]) if at else np.array(ids[0], dtype="<u4")
