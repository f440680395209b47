"""Synthetic training sentences for the span classifier, for use when no labeled data exists.

Each value is generated from a mask. The cue before it determines if it is PII or a hard negative.
"""

from __future__ import annotations

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from wordgrove.functions.literals import literal_array

# Alphabet for each mask character. `!` is a Luhn check digit; any other character is a literal.
_MASK_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}
_CARDS = ("#" * 15 + "!", "#" * 16, "#### #### #### ####", "####-####-####-###!")
_PHONES = ("(###) ###-####", "###-###-####", "0# ## ## ## ##", "0## #### ####")
_PLAIN_NUMBERS = ("#######", "#########", "##########", "###########")
_HEX_KEYS = ("#" + "%" * 31, "#" + "%" * 39, "#" + "%" * 63)
_KEYS = ("~~_#" + "*" * 31, "^^^^#" + "*" * 35, "#" + "*" * 42 + "=")
_HOSTS = (
    "#%%%:%%%%:%%%:%%%%:%%:%%%%:%%%:%%%%",
    "2%%%:%%%::%%%%:%%",
    "#%:%%:%%:%%:%%:%%",
)
_DATES = ("19##-0#-1#", "1#.0#.19##", "#/1#/19##")
_NAMES = tuple(
    " ".join(["^" + "~" * size] * n) for size in range(1, 16, 2) for n in (2, 3)
)

# Positive examples: (masks, pipe-separated preceding cues, PII kind).
PII_TEMPLATES = (
    (_CARDS, "|||card |Visa: |card number is |Karte |carte |tarjeta ", "account"),
    (("3### ###### ####!", "3#############!"), "|Amex |card no. ", "account"),
    (("^^## #### #### #### #### ##", "^^" + "#" * 20), "|IBAN |account: ", "account"),
    (_PHONES, "||phone: |call me on |Tel. |mobile ", "telephone"),
    (
        (*_PLAIN_NUMBERS, "###.###.####", "0###/######"),
        "phone: |call |Telefon |fax ",
        "telephone",
    ),
    (("###-##-####",), "|SSN |social security number ", "identity"),
    (
        ("^########", "#########", "^^######^"),
        "passport |passport no. |SSN: |DNI ",
        "identity",
    ),
    (_HEX_KEYS + _KEYS, "token = \"|api_key: |password=|Bearer |secret '", "secret"),
    (_KEYS, "", "secret"),
    (_DATES, "born |born on |date of birth: |DOB |geboren am ", "birthdate"),
    (_NAMES, "Mr. |Mrs. |Dr. |my name is |Patient: |regards, |signed by ", "person"),
    (
        ("~~~~~ [at] ~~~~~~ [dot] ~~~", "~~~.~~~~(at)~~~~~.~~"),
        "|mail: |write to ",
        "mailbox",
    ),
    (_HOSTS, "|IP |host ", "host"),
)
# Values that resemble PII but are not: (masks, pipe-separated preceding cues).
HARD_NEGATIVE_TEMPLATES = (
    (
        _CARDS + _PHONES + _PLAIN_NUMBERS,
        "order |invoice no. |tracking number |serial |part #",
    ),
    (("978-#-###-#####-#", "978##########", "1############"), "|ISBN |EAN |timestamp "),
    (
        ("#." + "#" * 16, "##.######", "####-####", "#.#.####.###", *_PLAIN_NUMBERS),
        "|about ",
    ),
    (("^########", "^^######^"), "|SKU |ticket "),
    (("### ### ### people", "########## bytes", "#" * 16 + " km"), "|some "),
    (_HEX_KEYS + ("%%%%%%%#-%%%%-%%%%-%%%%-%%%%%%%%%%%%",), "|commit |checksum: |SHA "),
    (("~~~~/~~~~~~/####/~~~~~~-~~~~", "~~~~~~_~~~~~~~~_~~~~~#"), "|see "),
    (_DATES + ("1#:2#:3#",), "||on |published |released on "),
    (_NAMES, "||in |the |under the "),
)
_PREFIXES = (
    "",
    "",
    "Thank you. ",
    "as agreed, ",
    "It reads:\n",
    "und dann ",
    "(",
    "voici ",
)
_SUFFIXES = ("", ".", ", as before.", " and more", "\nNext", '"', ") too", "!")


def generate_annotated_examples(
    spark: SparkSession, n_per_template: int = 200, seed: int = 0
) -> DataFrame:
    """Generate short ``text`` examples annotated with their PII ``spans``."""
    rng, rows = random.Random(seed), []
    for masks, cues, *kinds in (
        PII_TEMPLATES + HARD_NEGATIVE_TEMPLATES
    ) * n_per_template:
        prefix = rng.choice(_PREFIXES) + rng.choice(cues.split("|"))
        value = _fill_mask(rng.choice(masks), rng)
        text = prefix + value + rng.choice(_SUFFIXES)
        spans = [
            {"kind": kind, "start": len(prefix), "end": len(prefix + value)}
            for kind in kinds
        ]
        rows.append(
            {"text": text.upper() if rng.random() < 0.1 else text, "spans": spans}
        )
    schema = (
        "struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>"
    )
    return spark.range(0, 1, 1, 1).select(inline(literal_array(rows, schema)))


def _fill_mask(mask: str, rng: random.Random) -> str:
    value = "".join(rng.choice(_MASK_ALPHABETS.get(char, char)) for char in mask)
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    luhn_sum = sum(
        sum(divmod(digit * (2 - i % 2), 10)) for i, digit in enumerate(digits)
    )
    return value.replace("!", str(-luhn_sum % 10))
