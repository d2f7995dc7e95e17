"""Replace personal data and secrets by surrogates of the same kind.

A surrogate is the original under a keyed permutation of all strings of the same
format: digits stay digits, vowels vowels, capitals capitals, and separators stay
in place. Equal entities so get equal surrogates in the whole corpus, and
different ones never share a surrogate, without any exchange between documents.
First names are exchanged within their gender and script. Card numbers keep a
valid check digit, and mail addresses move to a reserved domain.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.llm.text import as_bytes, documents

#: First names by gender and script.
FIRST_NAMES = (
    "Alice Anna Barbara Caroline Charlotte Claire Elizabeth Emily Emma Jennifer Jessica Julia "
    "Katharina Laura Linda Margaret Maria Mary Olivia Patricia Sarah Sophie Susan Victoria",
    "Alexander Andrew Charles Christopher Daniel David Edward George Henry James John Joseph "
    "Matthew Michael Nicholas Oliver Patrick Paul Peter Richard Robert Stephen Thomas William",
    "Анна Галина Екатерина Елена Ирина Мария Наталья Оксана Ольга Светлана Татьяна Юлия",
    "Александр Алексей Андрей Богдан Владимир Дмитрий Иван Михаил Николай Олег Сергей Тарас",
)
#: More first names, in the same order of groups.
MORE_NAMES = (
    "Abigail Agnes Alexandra Amanda Amelia Amy Andrea Angela Anita Anne Antonia Ashley Astrid Beatrice Birgit "
    "Brenda Brigitte Camille Carla Carmen Carol Carolina Catherine Cecilia Chloe Christina Christine Claudia "
    "Cynthia Deborah Denise Diana Donna Dorothy Eleanor Elena Ellen Eva Fatima Fiona Florence Francesca Gabriela "
    "Giulia Hannah Heather Heidi Helen Helga Ingrid Irene Isabel Isabella Jacqueline Jane Janet Jasmine Joan "
    "Joanna Johanna Judith Karen Kathleen Kimberly Kristin Lauren Lena Lisa Louise Lucia Lucy Magdalena Marie "
    "Marta Martha Megan Melissa Mercedes Michelle Monica Monika Nancy Natalie Nicole Nina Pamela Paula Petra "
    "Priya Rachel Rebecca Renate Rosa Ruth Samantha Sabine Sandra Sharon Silvia Simone Sofia Stefanie Stephanie "
    "Teresa Theresa Ursula Valentina Vanessa Vera Veronica Yasmin Yvonne Zoe Agnieszka Katarzyna Małgorzata",
    "Aaron Adam Adrian Ahmed Alan Albert Alejandro Alfred Ali Andreas Andrzej Anthony Antonio Arthur Benjamin "
    "Bernard Bernd Brian Bruce Bruno Carl Carlos Christian Claude Dennis Diego Dieter Dmitri Donald Douglas Eduardo "
    "Emil Eric Erik Ernst Eugene Felix Fernando Francisco Frank Franz Frederick Friedrich Gary Gerald Gerhard "
    "Giovanni Giuseppe Günter Gregory Hans Harold Harry Hassan Heinrich Helmut Hugo Ian Ibrahim Ivan Jack Jacob "
    "Jakob Jan Jason Javier Jean Jeffrey Jonathan Jorge Josef José Joshua Juan Jürgen Justin Karl Keith Kenneth "
    "Kevin Klaus Krzysztof Lars Laurent Leo Leon Louis Luca Lucas Luis Lukas Manuel Marco Mario Mark Markus Martin "
    "Mateusz Max Michel Miguel Mohamed Mohammed Nathan Otto Pablo Pedro Philip Philippe Pierre Piotr Rafael Raj "
    "Raymond Roger Roland Ronald Ryan Samuel Scott Sebastian Simon Stefan Steven Sven Thierry Timothy Tobias "
    "Tomasz Vincent Walter Werner Wolfgang",
    "Алина Алла Анастасия Валентина Валерия Вера Вероника Виктория Дарья Евгения Ксения Лариса Людмила Марина "
    "Надежда Нина Полина Раиса Софья Тамара Олена Наталія Катерина Юлія Марія",
    "Анатолий Андрій Антон Артём Борис Вадим Валерий Василий Виктор Виталий Вячеслав Геннадий Георгий Григорий "
    "Денис Евгений Игорь Илья Кирилл Константин Леонид Максим Павел Пётр Роман Руслан Степан Юрий Володимир Петро",
)
NAME_GROUPS = tuple(tuple(f"{a} {b}".split()) for a, b in zip(FIRST_NAMES, MORE_NAMES))

#: Characters that may stand for each other.
CLASSES = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
           "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ")
PLACE = {c: (group, i) for group in CLASSES for i, c in enumerate(group)}

#: Matches start where a word does, so the time doesn't grow with the square of a word's length.
MAIL = re.compile(r"(?<![\w.+-])[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
NUMBER = re.compile(
    r"(?P<address>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))"
    r"|(?P<card>(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-]))"
    r"|(?P<phone>\+\d{1,3}(?:[ .-]?\(?\d{2,4}\)?){2,5}(?!\w)|\(\d{3}\) ?\d{3}-\d{4}(?!\w)"
    r"|(?<![\w-])\d{3}[-.]\d{3}[-.]\d{4}(?![\w-])|(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))")
#: A quoted secret ends at the next quotation mark or space, another one at the first other mark.
SECRET = re.compile(r"(?P<mark>\bAKIA|\bASIA|\bghp_|\bsk-|(?i:\b(?:password|passwd|secret|token|api_?key))"
                    r"[\"']?\s?[=:]\s?)(?P<quote>[\"'`“”„‘«])?"
                    r"(?P<secret>(?(quote)[^\s\"'`“”’»]{8,}|[\w+/-]{8,}))")
CAPITAL = "".join(c for c in map(chr, range(0x530)) if c.isupper())
WORD = rf"[{CAPITAL}](?:['’][{CAPITAL}])?[^\W\d_]+(?:-[{CAPITAL}][^\W\d_]+)*"
#: A first name and its surname, perhaps with an initial or particles between them.
NAME = re.compile(rf"(?<![\w-])({WORD})(?= (?:[{CAPITAL}]\. )?(?:(?:van|von|de|der|den|del|da|di|la|du) ){{0,3}}"
                  rf"(?=\w['’]?[^\W\d_]{{2}})({WORD}))")
#: Words that only a person's name follows: forms of address, and introductions.
TITLED = re.compile(rf"\b(?:(?:Mr|Mrs|Ms|Dr|Prof)\.?|Miss|Herrn?|Frau|Monsieur|Madame|Mme|Señora?|Sra?\.|"
                    rf"господин|госпожа|пан|пані) (?:({WORD}) )?({WORD})")
INTRODUCED = re.compile(rf"\b(?i:my name is|mein Name ist|ich heiße|je m['’]appelle|me llamo|mi nombre es|"
                        rf"меня зовут|мене звати) ({WORD})(?: ({WORD}))?")
#: Offices that stand after a form of address in place of a name.
OFFICES = frozenset("President Speaker Chairman Minister Secretary Doktor Professor Präsident Präsidentin "
                    "Bundeskanzler Bundeskanzlerin Président Ministre Presidente Ministro".split())
#: Words that no surname is taken from, however they are written; a text's own words in lower case come on top.
ORDINARY = frozenset("""
    a about after all also am an and any are as at be been but by can did do does for from had has have he her here
    him his how if in into is it its just left like made may me more my new no not now of off on one or our out over
    said saw she so some than that the their them then there they this to told up us was we went were what when
    where which who why will with would you your
    aber als am an auch auf aus bei das dem den der des die du ein eine er es für hat ich im in ist mit nach nicht
    noch oder sie sind und von war wie wir zu
    au aux avec ce ces dans de des du elle en est et il je la le les mais ne nous ou où par pas pour que qui sa ses
    son sur un une vous
    como con del el ella en era es esta la las los no para pero por que se sin su un una y
    а в и к на не но о он она они от по с то у что это я""".split())
#: What every number or secret contains.
HINT = re.compile(r"\+\d|\d[ .-]?\d[ .-]?\d|\(\d|[=:]\s?\S{8}|AKIA|ASIA|ghp_|sk-")
#: Endings that tell gender or origin in surnames and stay as they are.
ENDING = re.compile(r"(?:ова|ева|ина|ая|ов|ев|ин|ий|енко|son|sen|ez)$")


class Surrogates:
    """Keyed replacements for entities; the same key always gives the same ones."""

    def __init__(self, key: bytes):
        self.key = key
        self.scrambled = lru_cache(1 << 16)(self.scramble)
        self.first_names = {}
        for group in NAME_GROUPS:
            ring = sorted(group, key=lambda n: self.number("first name", n))
            self.first_names.update(zip(ring, ring[1:] + ring[:1]))

    def number(self, *parts: object) -> int:
        message = "\x00".join(map(str, parts)).encode("utf-8", "surrogatepass")
        return int.from_bytes(hmac.digest(self.key, message, hashlib.sha256), "big")

    def scramble(self, text: str, kind: str) -> str:
        """Permute all strings of the text's format, leaving none as it is.

        A Feistel network shifts each half of the characters by amounts that the
        other half decides. Running it, moving the last character by one and
        running it backwards is a permutation without fixed points.
        """
        slots = [(i, *PLACE[c]) for i, c in enumerate(text) if c in PLACE]
        if not slots:
            return text
        form = "".join(PLACE[c][0][0] if c in PLACE else c for c in text)
        values, sizes, half = [s[2] for s in slots], [len(s[1]) for s in slots], len(slots) // 2
        sides = (range(half), range(half, len(slots)))
        turns = [(turn, 1) for turn in range(4)] + [(turn, -1) for turn in reversed(range(4))]
        for at, (turn, sign) in enumerate(turns):
            if at == 4:
                values[-1] = (values[-1] + 1) % sizes[-1]
            moved, other = sides[turn % 2], sides[1 - turn % 2]
            shift = self.number(kind, form, turn, *[values[i] for i in other])
            for i in moved:
                shift, step = divmod(shift, sizes[i])
                values[i] = (values[i] + sign * step) % sizes[i]
        out = list(text)
        for (i, group, _), value in zip(slots, values):
            out[i] = group[value]
        return "".join(out)

    def mail(self, match: re.Match) -> str:
        name, domain = match[0].rsplit("@", 1)
        label = f"{self.number('domain', domain.lower()) % 36 ** 10:x}"
        return f"{self.scrambled(name, 'mail')}@m{label}.example.org"

    def numeric(self, match: re.Match) -> str:
        value, kind = match[0], match.lastgroup
        if kind == "address":
            # Addresses are numbers from 0 to 2**32 - 1; 10.x.y.z is a private network.
            low = [int(x) for x in value.split(".")]
            for turn in range(8):
                i = turn % 4
                low[i] = (low[i] + self.number(kind, turn, *low[:i], *low[i + 1:])) % 256
            return ".".join(map(str, low))
        if kind == "card":
            if not _luhn(value):
                return value
            body = self.scrambled(value[1:-1], kind)
            return next(c for c in (value[0] + body + str(d) for d in range(10)) if _luhn(c))
        country = re.match(r"\+\d{1,3}(?=\D)|", value)[0]
        return country + self.scrambled(value[len(country):], "phone")

    def secret(self, match: re.Match) -> str:
        return match["mark"] + (match["quote"] or "") + self.scrambled(match["secret"], "secret")

    def first_name(self, name: str) -> str:
        """Another name of the group; an unlisted name gets a surrogate that is unlisted too."""
        if name in self.first_names:
            return self.first_names[name]
        name = self.scrambled(name, "first name")
        while name in self.first_names:
            name = self.scrambled(name, "first name")
        return name

    def surname(self, name: str) -> str:
        """A surname with the same ending; one that would read as another ending is passed over."""
        cut = _ending(name)
        stem = self.scrambled(name[:cut], "surname")
        while _ending(stem + name[cut:]) != cut:
            stem = self.scrambled(stem, "surname")
        return stem + name[cut:]


def _ending(surname: str) -> int:
    found = ENDING.search(surname)
    return found.start() if found and found.start() > 2 else len(surname)


def _luhn(number: str) -> bool:
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def _without_ordinary_words(names: list[tuple[str, str]], text: str) -> list[tuple[str, str]]:
    """Leave out surnames that are ordinary words: common ones, or used in lower case in the same text."""
    if not names:
        return names
    used = set(re.findall(r"(?<![^\W_])[^\W\d_]+", text))
    return [(first, "" if last.lower() in ORDINARY or last.lower() in used else last) for first, last in names]


def replace_entities(text: str, surrogates: Surrogates) -> tuple[str, int]:
    """The text with surrogates for its entities, and how many were replaced."""
    found = 0
    if "@" in text:
        text, n = MAIL.subn(surrogates.mail, text)
        found += n
    if HINT.search(text):
        text, n = SECRET.subn(surrogates.secret, text)
        text, m = NUMBER.subn(surrogates.numeric, text)
        found += n + m
    names = [(first, last) for first, last in NAME.findall(text) if first in surrogates.first_names]
    names += [name for pattern in (TITLED, INTRODUCED) for name in pattern.findall(text)
              if OFFICES.isdisjoint(name)]
    names = _without_ordinary_words(names, text)
    if names:
        people = {last: surrogates.surname(last) for _, last in names if last}
        people |= {first: surrogates.first_name(first) for first, _ in names if first}
        # Later mentions by first name or surname alone are the same person.
        mention = re.compile(r"\b(?:" + "|".join(map(re.escape, sorted(people, key=len, reverse=True)))
                             + r")\b")
        text, n = mention.subn(lambda m: people[m[0]], text)
        found += n
    return text, found


def _replace(batches: Iterator[pd.Series], key: bytes) -> Iterator[pd.DataFrame]:
    surrogates = Surrogates(key)
    for texts in batches:
        yield pd.DataFrame([replace_entities(t.decode("utf-8", "replace"), surrogates) for t in texts],
                           columns=["text", "n"])


def replace_private_data(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """Replace the entities in a text column and add their number as ``n_entities``.

    A null text stays null with 0 entities. Equal texts get equal results under
    the same key. A column named n_entities is replaced.
    """
    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        return _replace(batches, key)

    done = F.pandas_udf(replace, "text string, n long")(as_bytes(text))
    return docs.withColumn("_done", done).withColumns({
        text: F.when(F.col(text).isNotNull(), F.col("_done.text")),
        "n_entities": F.col("_done.n")}).drop("_done")


def documents_with_surrogates(spark: SparkSession, tables_dir: str, key: bytes = b"corpus"
                              ) -> DataFrame:
    """Every document's text with surrogates. Use a secret key outside of tests."""
    return replace_private_data(documents(spark, tables_dir), key).select("doc_id", "text", "n_entities")
