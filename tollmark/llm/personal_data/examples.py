"""Generate annotated training sentences for the default model. All names, numbers and keys are synthetic."""

import re
import string
from collections.abc import Iterator
from random import Random

from tollmark.llm.personal_data.formats import Span, iban_remainder, luhn_sum

# Each entry holds an entity kind (None for a hard negative), its context prefixes and its value templates. In a
# template, # is any digit, % is a nonzero digit, and a name in braces is expanded by ``_fill_placeholder``.
# Anything after > is unlabelled text that follows the value.
_SENTENCE_TEMPLATES = (
    (
        "email",
        "|mail|write to|contact:",
        "{mailbox}@{word}.{ending}|{mailbox}@{word}#.{word}.{ending}",
    ),
    ("ip", "|from|host|address", "{octet}.{octet}.{octet}.{octet}|{ipv6}"),
    ("card", "|card|paid with|visa", "{card}"),
    (
        "phone",
        "|call|tel.",
        "+% (%##) ###-####|+%# %## ### ####|+%##########|(%##) ###-####|%##-###-####",
    ),
    (
        "phone",
        "call|tel.|phone:|mobile|fax",
        "0%## ######|0% ## ## ## ##|%##.###.####|%## ### ####",
    ),
    ("national_id", "|SSN|CPF|tax id", "###-##-####|###.###.###-##"),
    ("bank_account", "|IBAN|account", "{iban}"),
    (
        "secret",
        "token = \"|token = |api_key=|secret: |password |Bearer |access key '",
        "{hex}|{key}",
    ),
    (
        "birth_date",
        "born on|born|DOB:|date of birth",
        "19##-0%-1#|1#/0%/19##|2#.0%.200#|% {month} 19##",
    ),
    (
        "person",
        "Mr.|Mrs.|Ms|Dr.|Prof.|Dear|my name is|Name:",
        "{Word}|{Word} {Word}|{Word} {Word}",
    ),
    ("person", "Herr|Frau|Monsieur|Madame|Señor|Señora", "{Word}|{Word}|{Word} {Word}"),
    ("person", "", "{Word} {Word}> {speech}"),
    (
        "secret",
        'password: |password=|password = "|passphrase: ',
        "{word}|{word}{word}|{Word}{Word}|{letters}",
    ),
    (
        "address",
        "|lives at|ship to",
        "%# {Word} {street}|%## {Word} {street}|% {Word} {Word} {street}",
    ),
    (None, "|version|v|section|under CC BY|License, Version", "%|%.#|%.#.#|%.##.#"),
    (
        None,
        "|in|since|page|about|costs|room",
        "%#|%##|19##|20##|%,###|%#.##|%##,###,###|19##-20##|%# {Word}",
    ),
    (
        None,
        "|order|invoice|serial|ISBN",
        "%#####|%#########|%###############|%###################|978-#-###-#####-#",
    ),
    (
        None,
        "|on|updated|released|at",
        "20##-0%-1#|1#/0%/20##|2#.0%.200#|% {month} 20##|1#:3#|1#:2#:4#",
    ),
    (None, "|scores|sizes", "%# %# %#|%### %### %### %###|9##.9##.%##.%##|% % %# %##"),
    (None, "|commit|checksum|sha256:", "{hex}"),
    (None, "|model|follow", "{word}#|{word}##|{Word}-%#|@{word}|%th"),
    (None, "Dear|the name is|Dr", "{word}"),
    (
        None,
        "||in|the",
        "{Word}|{Word} {Word}|{Word} {Word}|{Word} {Word} {Word}|{Word} {Word} {Word} {Word}",
    ),
    (
        None,
        "",
        "{word}{word}|{Word}{word}|{word}{word}{word}|{WORD}|{WORD}{WORD} {WORD}|{word}: {word}|{word}. {Word}",
    ),
    (
        None,
        "",
        "{Word} {Word} {word}|{Word} {Word} {word} {word}|{Word} {Word} {Word} {word}",
    ),
    (
        None,
        "",
        "{Word}{word} {Word}{word} {word}|{Word} {Word}{word} {word}|{Word}{word} {Word} {word}",
    ),
    (
        None,
        "",
        "He {speech}|She {speech}|The {word} {speech}|{word} {speech}|password {word}|a password",
    ),
)
_COMMON_WORDS = "the of and to a in is it for on with was at by from or an as this that please our".split()
_SPEECH_VERBS = "wrote said asked replied".split()
_STREET_SUFFIXES = "Street St Avenue Ave Road Lane Drive Boulevard".split()
_MONTHS = "January February March April May June July August September October November December".split()
_PLACEHOLDER = re.compile(r"[#%]|\{\w+\}")


def generate_examples(count: int, seed: int = 0) -> Iterator[tuple[str, list[Span]]]:
    """Yield annotated sentences, each with one PII entity or hard negative surrounded by random words."""
    rng = Random(seed)
    for _ in range(count):
        kind, contexts, templates = rng.choice(_SENTENCE_TEMPLATES)
        context = rng.choice(contexts.split("|"))
        prefix = (
            f"{_generate_filler(rng)}{rng.choice(['', '', '.', ','])} {context}".lstrip(
                "., "
            )
        )
        prefix += "" if not prefix or prefix[-1] in " \"'=" else " "
        value = _PLACEHOLDER.sub(
            lambda placeholder: _fill_placeholder(rng, placeholder[0].strip("{}")),
            rng.choice(templates.split("|")),
        )
        value, _, suffix = value.partition(">")
        punctuation = (
            context[-1]
            if context.endswith(("'", '"'))
            else rng.choice(["", "", "", ".", ",", "!!", ";"])
        )
        text = f"{prefix}{value}{suffix}{punctuation} {_generate_filler(rng, capitalize=punctuation == '.')}".rstrip()
        yield text, [Span(len(prefix), len(prefix) + len(value), kind)] if kind else []


def _generate_filler(rng: Random, capitalize: bool = True) -> str:
    words = [
        rng.choice([_word(rng), rng.choice(_COMMON_WORDS)])
        for _ in range(rng.randrange(4))
    ]
    return " ".join(words).capitalize() if capitalize else " ".join(words)


def _word(rng: Random) -> str:
    return "".join(
        rng.choice("bcdfghklmnprstvw") + rng.choice("aeiou")
        for _ in range(rng.randint(2, 4))
    )


def _random_string(rng: Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))


def _format_in_groups_of_four(rng: Random, text: str, separators: list[str]) -> str:
    return rng.choice(separators).join(
        text[start : start + 4] for start in range(0, len(text), 4)
    )


def _fill_placeholder(rng: Random, name: str) -> str:
    match name:
        case "#" | "%":
            return rng.choice(string.digits[name == "%" :])
        case "word" | "Word":
            return _word(rng) if name.islower() else _word(rng).capitalize()
        case "WORD":
            return _word(rng).upper()
        case "letters":
            return _random_string(rng, string.ascii_letters, rng.randint(8, 24))
        case "speech":
            return rng.choice(_SPEECH_VERBS)
        case "mailbox":
            return _word(rng) + rng.choice(
                ["", f".{_word(rng)}", f".{rng.randrange(99)}", "7"]
            )
        case "octet":
            return str(rng.randrange(rng.choice([10, 100, 256, 256])))
        case "ipv6":
            groups = [f"{rng.getrandbits(rng.choice([8, 16, 16])):x}" for _ in range(7)]
            return rng.choice(
                [":".join(["2001", *groups]), f"2001:{groups[0]}::{groups[1]}:7"]
            )
        case "card":
            digits = rng.choice("345") + _random_string(
                rng, string.digits, rng.choice([13, 14, 14])
            )
            return _format_in_groups_of_four(
                rng, f"{digits}{-luhn_sum(digits + '0') % 10}", ["", " ", "-", "."]
            )
        case "iban":
            country = rng.choice(["DE", "ES", "PT", "AT"])
            digits = _random_string(rng, string.digits, rng.randint(16, 21))
            return _format_in_groups_of_four(
                rng,
                f"{country}{98 - iban_remainder(f'{country}00{digits}'):02}{digits}",
                ["", " "],
            )
        case "hex":
            return _random_string(rng, "0123456789abcdef", rng.choice([32, 40, 64]))
        case "key":
            return _random_string(
                rng, string.ascii_letters + 3 * string.digits, rng.randint(16, 44)
            )
        case _:
            return rng.choice(
                {
                    "ending": ["com", "org", "net", "de"],
                    "street": _STREET_SUFFIXES,
                    "month": _MONTHS,
                }[name]
            )
