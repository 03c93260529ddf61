"""Training examples for a corpus that nobody has annotated.

They come from two sources. Spans that the patterns prove label the corpus's own passages. And
invented entities, as well as harmless look-alikes, are set into stretches of its ordinary text.
Every value that is made here is random and belongs to nobody.
"""

import random
import re
import string
from collections.abc import Iterator
from zlib import crc32

from triloom.llm.pii.patterns import Span, find_pattern_spans

Example = tuple[str, list[Span]]

MAX_EXAMPLE_CHARS = 400
CONTEXT_CHARS = 48
# Signs that a stretch may hold an entity, and so must not be taught as ordinary text.
_ANCHOR = re.compile(r"[0-9@]+|(?i:[\[(]at[\])]|\b(?:Mrs?|Ms|Dr|Prof)[. ]|name is )")
# What the model calls each proven kind. Its own findings are likely, but not proven.
_PATTERN_KIND_TO_LABEL = {
    "email": "mailbox",
    "ip": "host",
    "card": "account",
    "phone": "telephone",
}

# In a template, <...> is the entity. # is a digit, ^ a hex digit, ~ a letter or digit, ? a letter
# and ! a capital. {w} is a word of the corpus, {W} one with a capital, and {a|b} is a choice.
_DATES = "{##/##/19##|19##-0#-##|##.##.19##|# March 19##|June 1#, 19##|20##-1#-0#|1# May 20##}"
_DOMAIN = "{com|org|net|de|fr|es}"
ENTITY_TEMPLATES = {
    "mailbox": [
        "<{w}.##@{w}#.{w}." + _DOMAIN + ">",
        "<{w}@{w}." + _DOMAIN + ">",
        "<{w} {[at] {w} [dot]|[AT] {w} [DOT]} " + _DOMAIN + ">",
        "<{w}.{w}(at){w}." + _DOMAIN + ">",
    ],
    "host": [
        "<{1##|##}.{1##|##|#}.{1##|##|#}.{1##|##|#}>",
        "<2001:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^>",
        "<{fe80|2001:db8}::^^^^:^^#^>",
    ],
    "account": [
        "<{4|5}###############>",
        "<{4|5}###############>",
        "<{#### #### #### ####|####-####-####-####|3### ###### #####}>",
        "{|IBAN }<{DE|FR|ES}## #### #### #### #### ##>",
    ],
    "telephone": [
        "<+{#|##} {(###) ###-####|## ### ####|### #######|#########}>",
        "{||call |Tel: |phone }<{(###) ###-####|###-###-####|###.###.####}>",
        "{call |Tel: |Tel. |phone }<{0## #######|0# ## ## ## ##|### ### ####}>",
    ],
    "ssn": ["{||SSN |SSN: }<###-##-####>"],
    "birthdate": ["{born|born on|DOB:|date of birth:|Birthday:} <" + _DATES + ">"],
    "address": [
        "<{#|##|###|####} {W} {Street|Avenue|Road|Lane|Drive|Boulevard}>",
        "<{##|###} {W} {W} {Street|Avenue|Road|Ave|Rd}>",
    ],
    "name": [
        "{Mr|Mrs|Ms|Dr|Prof}{.|} <{W} {W}>",
        "{Mr|Mrs|Ms|Dr}. <{W}>",
        "my name is <{W} {W}>",
    ],
    "secret": [
        '{token|api_key|secret|password} = "<' + "^" * 32 + '{|^^^^^^^^}>"',
        "{token|api_key|secret|password}{=|: }<~~#~~~~#~~{|~~~~~~|~~~~~~~~~~~~~~~~~~~~~~}>",
        "{token|api_key|secret|password}{=|: }<????????{|????|????????}>",
    ],
}
NON_PII_TEMPLATES = [
    "{#|##|###|####|#####|######|19##|20##}",
    "{#|##|###|####|19##|20##} {W}",
    "{version |v|release |{w} |!! !!-!! |{W}, version }{#|#.#|#.#.#|#.##.#}{|.}",
    "{on |since |updated |published |}" + _DATES,
    "{$|€|}{#,###|##.##|#,###,###|### ###|##%|#.######}",
    "{#:##|##:##:##|19##-20##|##-##|###-###|#/#|(19##)|[##]|#th|#x#}",
    "{# ## ### #|## ## ## ##|#, ##, ###|#.# #.# #.#|19## 19## 20##|# # # # # # # #}",
    "{ISBN 978-#-###-#####-#|order ########|item ##########|id #############}",
    "{commit |checksum |sha |}" + "^" * 32 + "{|^^^^^^^^}",
    "{@{w}|{w} @ {w}|{w}#|!!##|https://{w}.com/{w}/###|{w}.{w}.org|{w} = ##|{w}_#}",
    "{Copyright (c) 20## {W} {W}|{W}-#.#|Section #.#|page ## of ###|Dr. {w}|the name is {w}}",
]
_ALPHABETS = {
    "#": string.digits,
    "^": string.hexdigits[:16],
    "~": string.ascii_letters + string.digits,
    "?": string.ascii_letters,
    "!": string.ascii_uppercase,
}
_ENDINGS = ["", "", "", "", "", ".", ".", ",", ",", "!!", ")", ";", "***", "%%%", " |"]
_FALLBACK_TEXT = (
    "Please send the signed form to our office. We reply to all, and it is free."
)


def extract_pattern_examples(text: str) -> Iterator[Example]:
    """The short regions of a text whose every anchor lies in a proven span."""
    for start, end in _find_anchor_regions(text):
        if end - start > MAX_EXAMPLE_CHARS:
            continue
        region = rest = text[start:end]
        spans = list(find_pattern_spans(region))
        for span in spans:
            rest = rest[: span.start] + " " * (span.end - span.start) + rest[span.end :]
        if spans and not _ANCHOR.search(rest):
            yield region, [
                span._replace(kind=_PATTERN_KIND_TO_LABEL[span.kind]) for span in spans
            ]


def generate_synthetic_examples(text: str) -> Iterator[Example]:
    """Endless stretches of a text, each with an invented entity or look-alike in the middle."""
    chance = random.Random(crc32(text.encode()))
    while True:
        start = chance.randrange(max(1, len(text) - 2 * CONTEXT_CHARS))
        stretch = text[start : start + 2 * CONTEXT_CHARS]
        if _ANCHOR.search(stretch) or " " not in stretch:
            stretch = _FALLBACK_TEXT
        words = (
            re.findall(r"[^\W\d_]{2,12}", stretch.lower())
            or _FALLBACK_TEXT.split()[1:7]
        )
        kind = chance.choice(list(ENTITY_TEMPLATES)) if chance.random() < 0.65 else None
        filled = _fill_template(
            chance.choice(ENTITY_TEMPLATES.get(kind, NON_PII_TEMPLATES)), words, chance
        )
        gaps = [match.start() for match in re.finditer(r"\s", stretch)]
        gap = chance.choice(gaps)
        before = stretch[: gap + 1] if chance.random() < 0.9 else ""
        after = chance.choice(_ENDINGS) + (
            stretch[gap:] if chance.random() < 0.9 else ""
        )
        if kind is None:
            yield before + filled + after, []
            continue
        lead, entity, tail = re.split("[<>]", filled)
        begin = len(before + lead)
        yield before + lead + entity + tail + after, [
            Span(kind, begin, begin + len(entity))
        ]


def _find_anchor_regions(text: str) -> list[tuple[int, int]]:
    """The stretches within ``CONTEXT_CHARS`` of an anchor."""
    found = []
    for match in _ANCHOR.finditer(text):
        start = max(0, match.start() - CONTEXT_CHARS)
        end = match.end() + CONTEXT_CHARS
        if found and start <= found[-1][1]:
            start, _ = found.pop()
        found.append((start, end))
    return found


def _fill_template(template: str, words: list[str], chance: random.Random) -> str:
    def choose(match: re.Match) -> str:
        if match[1] in ("w", "W"):
            word = chance.choice(words)
            return word if match[1] == "w" else word.capitalize()
        return chance.choice(match[1].split("|"))

    while "{" in template:
        template = re.sub(r"\{([^{}]*)\}", choose, template)
    return "".join(chance.choice(_ALPHABETS.get(sign, sign)) for sign in template)
