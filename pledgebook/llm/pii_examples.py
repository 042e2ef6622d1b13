"""Synthetic annotated sentences that train the tagger on first and repeated mentions of PII.

Names and numbers are randomly generated for each sentence, so the model can only learn their shape and context.
"""

from __future__ import annotations

import random
import re

from pledgebook.llm.pii_patterns import Span

# Phrases that introduce a person, a phone number or a card, in English, German, French and Spanish.
_CUES = {
    "title": "Mr|Mr.|Mrs|Mrs.|Ms|Ms.|Dr|Dr.|Prof.|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr.|Sra.",
    "naming": "my name is|Name:|signed by|Best regards,|Sincerely,|ich heiße|mein Name ist|je m'appelle|me llamo",
    "calling": "call|call me at|call us on|phone|Phone:|phone number is|Tel.|Tel:|mobile|Telefon:|téléphone|teléfono",
    "paying": "card|Card:|card number|card number is|Visa|Mastercard|Kreditkarte|carte bancaire|tarjeta",
}

# {field} is a placeholder, and {field:kind} is also annotated as PII of that kind. "~" expands to random filler words.
_TEMPLATES = (
    "~ {title} {last:name} ~.",
    "~ {title} {first:name} {last:name} ~. {last:name} ~ {last:name} ~ {first:name} ~.",
    "~ {last:name} ~. {last:name} ~ {title} {last:name}, ~ {last:name} ~ {last:name}. {word} ~ {last:name}.",
    "~ {naming} {first:name} {last:name}. {word} ~ {first:name} {last:name} ~.",
    "~ {naming} {first:name} ~. {word} {first:name} ~. {word} {first:name} ~. {word} {first:name} ~.",
    "~ {address} ~ {first:name} {last:name} ~. {last:name} ~.",
    "{first:name} ~ {last:name} ~ {address} ~.",
    "~ {calling} {phone:phone} ~.",
    "~ {calling} {phone:phone}, ~ {phone:phone} ~.",
    "~ +1 ({area}) {exchange}-{line} ~ {exchange:phone}-{line:phone} ~.",
    "~ {local_phone:phone} ~ +44 {area} {exchange} {line} ~.",
    "~ {paying} {card:card} ~.",
    "~ {paying} {card:card} ~ {line:card} ~ {card:card}.",
    "{word} ~. {word} ~ {first} {last} ~ {year} ~ {word} ~ {first} {last}, ~ {year}.",
    "~ {phone} ~ {card} ~ {line} ~ {area} ~ {first} ~ {local_phone} ~.",
    "{word} {word} {word} ~ {shout} {shout} ~ {area} {line} {year} ~ {last} ~ {calling} {small} ~ {paying} {small} ~.",
)

_PHONE_FORMATS = (
    "###-###-####",
    "### ### ####",
    "###-####",
    "###.###.####",
    "#" * 10,
    "0### #######",
    "0# ## ## ## ##",
)
_CARD_FORMATS = (
    "#### #### #### ",
    "####-####-####-",
    "############",
    "####.####.####.",
)
_COMMON_WORDS = "the of and to in is by at on a me us ist der die und de la le el que number".split()


def generate_synthetic_examples(
    per_template: int = 90, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate (text, PII spans) training examples. PII that the regexes detect is not annotated."""
    rng = random.Random(seed)
    return [
        _render_template(template, example_idx, rng)
        for template in _TEMPLATES
        for example_idx in range(per_template)
    ]


def _render_template(
    template: str, example_idx: int, rng: random.Random
) -> tuple[str, list[Span]]:
    field_values = _generate_field_values(example_idx, rng)
    text, spans = "", []
    for literal, field, kind in re.findall(r"([^{]*)(?:\{(\w+):?(\w*)\})?", template):
        text += re.sub("~", lambda _: _random_filler(rng), literal)
        value = field_values.get(field, "")
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value
    return text, spans


def _generate_field_values(example_idx: int, rng: random.Random) -> dict[str, str]:
    def fill_digits(fmt: str) -> str:
        return re.sub("#", lambda _: str(rng.randrange(10)), fmt)

    cues = {field: phrases.split("|") for field, phrases in _CUES.items()}
    first, last, area, exchange, line = (
        _random_word(rng),
        _random_word(rng),
        fill_digits("###"),
        fill_digits("###"),
        fill_digits("####"),
    )
    return {
        field: phrases[example_idx % len(phrases)] for field, phrases in cues.items()
    } | {
        "first": first.title(),
        "last": last.title(),
        "address": f"{first}{rng.choice('._')}{last}@example.org",
        "word": _random_word(rng).title(),
        "shout": _random_word(rng).upper(),
        "area": area,
        "exchange": exchange,
        "line": line,
        "local_phone": rng.choice(["", " ", "-", "."]).join([area, exchange, line]),
        "phone": fill_digits(rng.choice(_PHONE_FORMATS)),
        "card": fill_digits(rng.choice(_CARD_FORMATS)) + line,
        "year": fill_digits("19##"),
        "small": fill_digits(rng.choice(["#", "##"])),
    }


def _random_word(rng: random.Random) -> str:
    return "".join(
        rng.choice("bdfgklmnprstv") + rng.choice("aeiou")
        for _ in range(rng.randint(3, 4))
    )


def _random_filler(rng: random.Random) -> str:
    return " ".join(
        rng.choice(_COMMON_WORDS) if rng.random() < 0.5 else _random_word(rng)
        for _ in range(3)
    )
