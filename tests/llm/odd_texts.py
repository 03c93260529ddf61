"""Synthetic edge-case documents."""

import random

_rng = random.Random(5)
_WORDS = [
    "".join(_rng.choices("abcdeéfgnorstü", k=_rng.randint(2, 8))) for _ in range(3000)
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words separated by spaces and occasional newlines."""
    rng = random.Random(seed)
    separators = " " * 15 + "\n"
    return "".join(
        rng.choice(_WORDS) + rng.choice(separators) for _ in range(num_words)
    )[:-1]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "One",
    "two WORDS",
    "ÉCOLE École école İstanbul ΟΔΟΣ straße",
    "no break   and em  spaces \x1c \x85 end ",
    "it's they'RE we'll  'd\n\n\nnext\r\n\r\nnext\n",
    "é ́ ạ̇ 👩‍👩‍👧 \x00 �",
    "日本語のテキスト、漢字とかな。" * 20,
    "a <|endoftext|> b \n <|endoftext|><|startoftext|>c <|ENDOFTEXT|>",
    "12345 6.78 #*$%&|<> ...",
    "x" * 5_000,
    generate_text(1, 30_000),
]
# The edge-case texts, plus duplicate rows, a duplicate ID, null IDs and one text under two IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, generate_text(2, 60)),
    (20, generate_text(2, 60)),
    (20, generate_text(3, 60)),
    (None, generate_text(4, 60)),
    (None, generate_text(2, 60)),
    (-21, generate_text(3, 60)),
]
# Names that collide with columns created by the operators.
CONFLICTING_COLUMN_NAMES = (
    "row text_key fingerprint rank first n_words counts failure_bits kept policy score lang_pred"
    " spans shard slot key n position ids start length pool part seed item_id stratum prompt a.b"
).split()
