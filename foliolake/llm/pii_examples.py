"""Synthetic training examples for the PII model, used when no annotations are available.

Random names and numbers are injected into corpus texts. Positive entities are introduced once by a cue phrase
or a pattern match, and all their mentions are labelled. Hard negatives have the same format and frequency but
are never introduced that way. This trains the model to rely on context and consistency rather than surface form.
"""

import random
import re
from string import digits

from foliolake.llm.pii_patterns import Span, is_card

# Cue phrases that introduce PII in English, German, French and Spanish; {} is the entity placeholder.
ENTITY_TEMPLATES = {
    "name": (
        "Mr. {}",
        "Mrs. {}",
        "Ms. {}",
        "Dr. {}",
        "Prof. {}",
        "My name is {}",
        "Name: {}",
        "Dear {},",
        "Regards, {}",
        "Herr {}",
        "Frau {}",
        "Mein Name ist {}",
        "Monsieur {}",
        "Madame {}",
        "Je m'appelle {}",
        "Señor {}",
        "Señora {}",
        "Me llamo {}",
    ),
    "phone": (
        "Phone: {}",
        "Tel. {}",
        "Tel: {}",
        "Mobile: {}",
        "Call me at {}",
        "Telefon: {}",
        "Teléfono: {}",
    ),
    "card": (
        "Card ending in {}",
        "Card number: {}",
        "Kartennummer: {}",
        "Numéro de carte : {}",
        "Tarjeta: {}",
    ),
}
# Neutral phrases that place a name-like word or a number in a sentence without implying that it is PII.
NEGATIVE_TEMPLATES = (
    "{}",
    "{}",
    "{},",
    "in {}",
    "at {}",
    "It is {}",
    "Das ist {}",
    "Order: {}",
    "No. {}",
    "the {}",
)
# Number formats; each 0 is a placeholder for a digit.
NUMBER_FORMATS = {
    "phone": (
        "000-0000",
        "(000) 000-0000",
        "000 000 0000",
        "0000 000000",
        "000.000.0000",
        "0000000000",
    ),
    "card": ("0000", "0000", "0000 0000 0000 0000", "0000000000000000"),
}

Fragment = tuple[str, str, str | None]


def generate_synthetic_example(text: str, seed: int) -> tuple[str, list[Span]]:
    """Inject two synthetic entities and some negatives between sentences, and return the text and entity spans."""
    rng = random.Random(seed)
    fragments = [
        fragment
        for is_pii in (True, True, False, False, False)
        for fragment in _generate_entity_mentions(rng, is_pii)
    ]
    noise_tokens = (
        _random_number(rng, "0" * rng.randint(1, 6)),
        _random_word(rng).upper(),
        _random_word(rng)[: rng.randint(1, 4)],
    )
    fragments += [
        (rng.choice(NEGATIVE_TEMPLATES), token, None) for token in noise_tokens
    ]
    rng.shuffle(fragments)
    sentence_starts = [0, *(match.end() for match in re.finditer(r"[.!?]\s", text))]
    parts, spans, cursor, output_len = [], [], 0, 0
    for insert_at, (template, mention, kind) in zip(
        sorted(rng.choices(sentence_starts, k=len(fragments))), fragments
    ):
        (prefix, suffix), filler, is_mid_sentence = (
            template.split("{}"),
            _random_word(rng),
            rng.random() < 0.5,
        )
        prefix = text[cursor:insert_at] + f"{filler} " * is_mid_sentence + prefix
        suffix += (
            f" {filler.lower()}. "
            if suffix or is_mid_sentence or rng.random() < 0.5
            else ". "
        )
        if kind:
            spans.append(
                Span(
                    kind,
                    output_len + len(prefix),
                    output_len + len(prefix) + len(mention),
                )
            )
        parts.append(prefix + mention + suffix)
        cursor = insert_at
        output_len = output_len + len(parts[-1])
    return "".join(parts) + text[cursor:], spans


def _generate_entity_mentions(rng: random.Random, is_pii: bool) -> list[Fragment]:
    """Generate a (template, text, kind) tuple for each mention of one entity. The kind is None for negatives."""
    kind = rng.choice(["name", "name", "phone", "card"])
    if kind == "name":
        words = [_random_word(rng) for _ in range(rng.choice([1, 2, 2, 3]))]
        full_form, variants = " ".join(words), [words[0], words[-1], words[-1].upper()]
        pattern_form = f"{'.'.join(words)}@{_random_word(rng)}.example".lower()
    elif kind == "phone":
        full_form = _random_number(rng, rng.choice(NUMBER_FORMATS[kind]))
        variants, pattern_form = [
            re.sub(r"\D", "", full_form)
        ], f"+{_random_number(rng, '00')} {full_form}"
    else:
        full_form = _random_number(rng, rng.choice(NUMBER_FORMATS[kind]))
        variants, card_suffix = [full_form[-4:]], _random_number(
            rng, "0" * 11
        ) + full_form[-4:]
        pattern_form = next(
            first_digit + card_suffix
            for first_digit in digits
            if is_card(first_digit + card_suffix)
        )
    label = kind if is_pii else None
    if is_pii and rng.random() < 0.2:
        first_mention = ("{}", pattern_form, None)
    else:
        first_mention = (
            rng.choice(ENTITY_TEMPLATES[kind] if is_pii else NEGATIVE_TEMPLATES),
            full_form,
            label,
        )
    n_repeats = rng.choice([0, 0, 1, 1, 2, 3, 8])
    return [
        first_mention,
        *(
            (rng.choice(NEGATIVE_TEMPLATES), rng.choice([full_form, *variants]), label)
            for _ in range(n_repeats)
        ),
    ]


def _random_word(rng: random.Random) -> str:
    return "".join(
        rng.choice("bdfgklmnprstvz") + rng.choice("aeiou")
        for _ in range(rng.randint(2, 4))
    ).title()


def _random_number(rng: random.Random, number_format: str) -> str:
    return "".join(
        rng.choice(digits) if char == "0" else char for char in number_format
    )
