"""Training data for the default model: synthetic PII and hard negatives embedded in real text.

In templates, ``#`` is a random digit, ``^`` a random uppercase letter, and a placeholder in braces
a random value of that type.
"""

import re
import string
from collections.abc import Sequence
from random import Random

from tillscope.llm.pii_patterns import Span
from tillscope.llm.segments import WORD_CLASSES

DATE_FORMATS = [
    "##/##/19##",
    "##.##.19##",
    "19##-##-##",
    "# {Month} 19##",
    "{Month} ##, 19##",
]
# (kind, context templates with the entity at "{}", entity templates). Kind None is a hard negative.
ENTITY_TEMPLATES = [
    (
        "person",
        ["{}", "{}", "by {}", "Dear {},", "Contact {}", "Mr. {}"],
        ["{Given} {Family}"],
    ),
    (
        "person",
        ["Mr. {}", "Mrs. {}", "Ms {}", "Dr. {}", "Prof. {}"],
        ["{Family}", "{Word}", "{Word} {Word}", "{Given} {Word}"],
    ),
    (
        "person",
        ["my name is {}", "Name: {}"],
        ["{Word} {Word}", "{Given} {Word}", "{Word} {Family}"],
    ),
    (
        "person",
        ["{}", "by {}", "ask {}", "Dear {},", "Contact {}", "Name: {}"],
        [
            "{Given} ^. {Family}",
            "{Given} O'{Word}",
            "{Given} {particle} {Family}",
            "{GIVEN} {FAMILY}",
            "{Family}, {Given}",
        ],
    ),
    ("person", ["my name is {}", "My name is {}", "Name: {}", "Dear {},"], ["{Given}"]),
    (
        "address",
        ["{}", "{}", "lives at {}", "Address: {}", "to {},"],
        [
            "{number} {Word} {Street}",
            "{number} {Word} {Word} {Street}",
            "{number} {Family} {Street}",
        ],
    ),
    (
        "birth_date",
        ["born {}", "born on {}", "DOB: {}", "date of birth: {}", "birthday {}"],
        DATE_FORMATS,
    ),
    (
        "national_id",
        ["{}", "SSN {}", "SSN: {}", "social security number {}"],
        ["###-##-####"],
    ),
    (
        "national_id",
        ["passport {}", "passport number {}", "Passport no. {}"],
        ["^########", "#########"],
    ),
    (
        "account_number",
        ["{}", "{}", "{}", "account {}", "card {}"],
        [
            "################",
            "################",
            "#### #### #### ####",
            "####-####-####-####",
        ],
    ),
    (
        "account_number",
        ["{}", "IBAN {}", "IBAN: {}"],
        ["^^####################", "^^## #### #### #### #### ##"],
    ),
    (
        "local_phone",
        ["{}", "call {}", "Tel: {}", "phone {}", "on {}"],
        [
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0## #### ####",
            "0# ## ## ## ##",
        ],
    ),
    (
        "masked_email",
        ["{}", "write to {}", "e-mail: {}"],
        [
            "{name} at {word} dot {ending}",
            "{name} [at] {word} [dot] {ending}",
            "{name}(at){word}(dot){ending}",
        ],
    ),
    (
        "secret",
        [
            "{credential}={}",
            "{credential}: {}",
            '{credential} = "{}"',
            "{CREDENTIAL}={}",
            '{CREDENTIAL} = "{}"',
        ],
        ["{hex}", "{hex}", "{HEX}", "{random}", "{word}##", "{Word}####"],
    ),
    ("secret", ["Bearer {}", "api_key {}"], ["{hex}", "{random}"]),
    (
        "secret",
        ["{}", "{}", "key {}"],
        ["AKIA{access}", "AKIA{access}", "AKIA" + "^" * 16],
    ),
    (None, ["{}", "on {}", "published {}", "since {}"], DATE_FORMATS),
    (None, ["{}", "commit {}", "checksum: {}", "id={}"], ["{hex}"]),
    (
        None,
        [
            "{}",
            "{}",
            "in {}",
            "page {}",
            "order {}",
            "version {}",
            "ISBN {}",
            "number {}",
        ],
        [
            "{number}",
            "19##",
            "#.#",
            "#.##.#",
            "$##.##",
            "##:##",
            "##%",
            "#,###,###",
            "########",
            "19##-20##",
            "978-#-###-#####-#",
            "{number} {Word} {Word}",
        ],
    ),
    (
        None,
        ["{}", "{}", "{}", "the {}", "by {}", "in {}"],
        [
            "{Word} {Word}",
            "{Word} {Word}",
            "{Word} {Word} {Word}",
            "{Given} {Word}",
            "{Word} {Family}",
            "{Word} {Street}",
        ],
    ),
    (
        None,
        ["{}", "{}", "the {}", "by {}", "in {}"],
        [
            "{Word}",
            "{WORD}",
            "{WORD} {WORD}",
            "{Word}, {Word}",
            "{Word} {particle} {Word}",
        ],
    ),
    (
        None,
        ["the {}", "a {}", "{}"],
        [
            "{credential} {word}",
            "{credential}. {Word}",
            "dot {word}",
            "{credential} is {word}",
        ],
    ),
    (None, ["{}"], ["{name}.##@{word}#.{ending}", "+1 (###) ###-####", "1#.1##.##.#"]),
]
# Fallback context for a corpus with no usable text.
PLAIN_PROSE = (
    "The report was sent last week, and nobody has read it since. Please let us know if anything is"
    " missing from the list of things that we should bring to the next meeting."
)
CONTEXT_WORDS = 3


def _render_template(template: str, rng: Random, words: Sequence[str]) -> str:
    def generate_value(name: str) -> str:
        choice = rng.choice
        random_string = lambda chars, size: "".join(rng.choices(chars, k=size))
        match name.lower():
            case "word":
                return re.sub(r"\W", "", choice(words)).lower().ljust(2, "e")
            case "given" | "family":
                return choice(WORD_CLASSES[f"{name.lower()} name"])
            case "name":
                return generate_value(choice(["word", "given", "family"]))
            case "particle":
                return choice(["da", "de", "del", "di", "van", "von"])
            case "number":
                return str(rng.randrange(1, 10 ** rng.randint(1, 4)))
            case "ending":
                return choice(["com", "org", "net", "edu", "de", "fr"])
            case "hex":
                return random_string(
                    "0123456789abcdef", choice([16, 18, 24, 32, 40, 64])
                )
            case "random":
                return random_string(
                    string.ascii_letters + string.digits, rng.randint(12, 48)
                )
            case "access":
                return random_string(string.ascii_uppercase + "234567", 16)
            case other:
                return choice(WORD_CLASSES[other])

    def replace_placeholder(match: re.Match) -> str:
        if not (name := match[1]):
            return rng.choice(
                string.digits if match[0] == "#" else string.ascii_uppercase
            )
        text = generate_value(name)
        return (
            text.upper()
            if name.isupper()
            else text.capitalize() if name.istitle() else text
        )

    return re.sub(r"[#^]|\{(\w+)\}", replace_placeholder, template)


def generate_synthetic_examples(
    texts: Sequence[str], num_examples: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``num_examples`` (sentence, spans) pairs, sampling context words from ``texts``.

    Words containing digits are excluded from the context because they may be unlabeled PII.
    """
    rng, examples = Random(seed), []
    sources = [
        [w for w in text.split() if not re.search(r"[\d@=]", w) and len(w) < 30]
        for text in texts
    ]
    sources = [words for words in sources if words]
    sources += [PLAIN_PROSE.split()] * (1 + len(sources) // 5)
    for _ in range(num_examples):
        words, (kind, contexts, templates) = rng.choice(sources), rng.choice(
            ENTITY_TEMPLATES
        )
        pos = rng.randrange(len(words))
        prefix, suffix = _render_template(rng.choice(contexts), rng, words).split("{}")
        entity = _render_template(rng.choice(templates), rng, words)
        prefix = " ".join(
            [*words[max(pos - rng.randint(0, CONTEXT_WORDS), 0) : pos], prefix]
        )
        suffix += rng.choice(["", "", "", ".", ",", rng.choice(string.punctuation) * 2])
        suffix = " ".join([suffix, *words[pos : pos + rng.randint(0, CONTEXT_WORDS)]])
        spans = [Span(kind, len(prefix), len(prefix + entity))] if kind else []
        examples.append((prefix + entity + suffix, spans))
    return examples
