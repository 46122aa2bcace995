"""Find personal data and credentials in a text, and make surrogates of the same kind and form.

A surrogate follows from a key, the entity and the number of the attempt, so one entity has one surrogate in every
document.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from functools import lru_cache
from hashlib import blake2b, shake_256
from typing import NamedTuple

from skyledger.llm.given_names import GIVEN_NAMES

_LIST_OF = {name: kind for kind, names in GIVEN_NAMES.items() for name in names.split()}
_UPPER = "A-ZÀ-ÖØ-Þ" + "".join(c for c in map(chr, range(0x100, 0x180)) if c.isupper())
_LOWER = "a-zß-öø-ÿ" + "".join(c for c in map(chr, range(0x100, 0x180)) if c.islower())
#: Letters of a surname by script, and syllables that new surnames are made of.
_SURNAME = {"latin": rf"(?:Mc|Mac|[DO]['’])?[{_UPPER}][{_LOWER}]+(?:-[{_UPPER}][{_LOWER}]+)?", "cyrillic": "[А-ЯЁ][а-яё]+",
            "greek": "[Ά-ΏΑ-Ϋ][ΐά-ώ]+"}
#: What may stand between a given name and a surname, besides more given names.
_BETWEEN = {"latin": rf"[{_UPPER}]\.|van|von|der|den|de|del|della|di|da|dos|la|le|ter|zu|bin|al", "cyrillic": r"[А-ЯЁ]\.",
            "greek": r"[Α-Ω]\."}
#: Titles that a name follows, and words after them that are no names.
_TITLES = {"latin": r"(?:Mrs?|Ms|Dr|Prof)\.?|Miss|Professor|Herrn?|Frau|Monsieur|Madame|Mme|Señora?|Signora?",
           "cyrillic": "[Гг]осподин|[Гг]оспожа|[Гг]-н|[Гг]-жа", "greek": "[Κκ]ύριος|[Κκ]υρία"}
_OFFICES = ("Ambassador|Chair|Chairman|Chancellor|Commissioner|Director|Emeritus|Governor|Judge|Justice|Mayor|Minister|"
            "President|Secretary|Senator|Speaker|Doktor|Professor|Präsident|Präsidentin|Who|Pepper|Universe|World|And|Or|The")
_SYLLABLES = {
    "latin": "bar bel cor dan del far gar hal jan kel lan lor mar mel nor pal ran rol san sel tan tor val ven wil zan",
    "cyrillic": "бар вел гор дан кор лар лен мар мел нор пал ран сав сел тар тор фад хар чер шан",
    "greek": "βαλ γαρ δαν θελ καλ κορ λαν μαρ μελ ναρ παλ ραν σαν σελ ταν τορ φαν χαρ",
}

_IP = r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?!\.?[0-9])"
_CARD = r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9])"
_SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
#: Numbers that end a phone number before them. The last digits of the phone number do not count as a card's first.
_NUMBER = rf"(?:{_IP}|{_SOCIAL}|{_CARD}(?![ -]?[0-9]))"

PATTERNS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "access_key": r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])",
    "password": r"(?i:password|passwd|secret|token|api[_-]?key) ?[=:] ?[\"']?"
                r"(?P<hidden>(?=[A-Za-z_./+-]*[0-9])[A-Za-z0-9_./+-]{6,})",
    "ip": _IP,
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "card": _CARD,
    "social": _SOCIAL,
    "phone": r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}"
             rf"(?:[ .-](?!{_NUMBER})[0-9]{{2,8}}){{1,3}}(?![0-9])|\+[0-9]{{8,15}}(?![0-9])"
             r"|(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[-.])[0-9]{3}[-.][0-9]{4}(?![0-9])",
}


def _any_of(words: list[str]) -> str:
    """A pattern for any of some words that reads shared beginnings once."""
    after: dict[str, list[str]] = {}
    for word in filter(None, words):
        after.setdefault(word[0], []).append(word[1:])
    rest = "|".join(re.escape(letter) + _any_of(ends) for letter, ends in after.items())
    return f"(?:{rest}){'?' if '' in words else ''}" if rest else ""


_GIVEN = {script: _any_of([n for n, (s, _) in _LIST_OF.items() if s == script]) for script in _SURNAME}
_FULL_NAME = {script: rf"(?<!\w){_GIVEN[script]} +(?:(?:{_GIVEN[script]}|{_BETWEEN[script]}) +){{0,3}}{surname}(?!\w)"
              for script, surname in _SURNAME.items()}
#: A title and one or two names. A listed given name after a title begins a full name instead.
_TITLED = {f"titled_{script}": rf"(?<!\w)(?:{_TITLES[script]}) +(?!(?:{_GIVEN[script]}|{_OFFICES})(?!\w)){surname}"
                               rf"(?: +{surname})?(?!\w)" for script, surname in _SURNAME.items()}
_ALL = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in (PATTERNS | _FULL_NAME | _TITLED).items()))
#: Every text with an entity matches this simpler pattern, which has no look-around.
MAYBE = "|".join(["@", "AKIA", "(?i:password|passwd|secret|token|api[_-]?key) ?[=:]", r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]",
                  r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}", r"[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}", r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
                  r"\+[0-9]", r"[0-9]{3}\)? ?[-.]?[0-9]{3}[-.][0-9]{4}", *(rf"{_GIVEN[script]} +(?:[^a-z ]|(?:{_BETWEEN[script]}) )" for script in _SURNAME),
                  *(f"(?:{titles}) +[^a-z ]" for titles in _TITLES.values())])


class Mention(NamedTuple):
    """A piece of a text and the entity it names; `value` is the same however the entity is written."""

    start: int
    end: int
    kind: str
    value: str


def _value(kind: str, text: str) -> str:
    if kind in ("card", "phone", "social"):
        return "".join(c for c in text if c.isdigit())
    return text.replace(" ", "") if kind == "iban" else text.lower() if kind == "email" else text


def mentions(text: str) -> list[Mention]:
    """All entities of a text in order. A surname counts wherever it stands once a full name in the text has it."""
    found, surnames = [], {}
    for match in _ALL.finditer(text):
        kind = match.lastgroup
        if kind in _FULL_NAME or kind in _TITLED:
            script, words = kind.removeprefix("titled_"), list(re.finditer("[^ ]+", match[0]))
            for word in words[kind in _TITLED :]:
                last = word is words[-1] or kind in _TITLED
                if last or word[0] in _LIST_OF:
                    found.append(Mention(match.start() + word.start(), match.start() + word.end(),
                                         script if last else "given", word[0]))
                if last:
                    surnames[word[0]] = script
        else:
            start = match.start("hidden" if kind == "password" else 0)
            found.append(Mention(start, match.end(), kind, _value(kind, text[start : match.end()])))
    if surnames:
        starts, ends = [m.start for m in found], [m.end for m in found]
        alone = re.compile(rf"(?<!\w)(?:{'|'.join(map(re.escape, surnames))})(?!\w)")
        found += [Mention(m.start(), m.end(), surnames[m[0]], m[0]) for m in alone.finditer(text)
                  if bisect_right(ends, m.start()) == bisect_left(starts, m.end())]
        found.sort()
    return found


class _Dice:
    """Choices that follow from a key and an entity."""

    def __init__(self, key: str, kind: str, value: str, attempt: int):
        seed = "\0".join((key, kind, value, str(attempt))).encode("utf-8", "surrogatepass")
        self.number = int.from_bytes(shake_256(seed).digest(2 * len(value) + 32))

    def pick(self, options: str | list[str]) -> str:
        self.number, at = divmod(self.number, len(options))
        return options[at]

    def like(self, text: str) -> str:
        """Random characters of the same kinds."""
        return "".join(self.pick("0123456789") if c.isdigit() else self.pick("abcdefghijklmnopqrstuvwxyz") if c.islower()
                       else self.pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ") if c.isupper() else c for c in text)


def _luhn(digits: str) -> int:
    """The remainder that is 0 for a valid card number."""
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10


@lru_cache(maxsize=8)
def _other_names(key: str) -> dict[str, str]:
    """Another name of the same list for each given name, and never one name for two."""
    out = {}
    for names in GIVEN_NAMES.values():
        order = sorted(names.split(), key=lambda n: blake2b(n.encode(), key=blake2b(key.encode()).digest()).digest())
        out |= dict(zip(order, order[1:] + order[:1], strict=True))
    return out


def surrogate(key: str, kind: str, value: str, attempt: int = 0) -> str:
    """What stands for an entity. Another attempt gives another surrogate, longer ones for short emails and names."""
    dice = _Dice(key, kind, value, attempt)
    if kind == "given":
        return _other_names(key)[value]
    if kind in _SYLLABLES:
        return "".join(dice.pick(_SYLLABLES[kind].split()) for _ in range(3 + attempt // 4)).capitalize()
    if kind == "ip":
        return ".".join(dice.pick([str(n) for n in range(1, 255)]) for _ in range(4))
    if kind == "email":
        name, _, domain = value.partition("@")
        labels, _, top = domain.rpartition(".")
        return f"{dice.like(name)}{dice.like('0' * (attempt // 4))}@{dice.like(labels)}.{top}"
    if kind == "card":
        made = value[0] + dice.like(value[1:])
        if _luhn(value) == 0:
            made = next(made[:-1] + d for d in "0123456789" if _luhn(made[:-1] + d) == 0)
        return made
    kept = {"access_key": 4, "iban": 2, "phone": 1}.get(kind, 0)
    return value[:kept] + dice.like(value[kept:])


def written_like(text: str, kind: str, made: str) -> str:
    """A surrogate in the form of the mention it replaces: the same separators and spaces."""
    if kind in ("card", "phone", "social", "iban"):
        left = iter(made)
        return "".join(next(left) if c.isalnum() else c for c in text)
    return made
