"""Replaces personal data in texts with keyed surrogates of the same kind and format.

Detected: e-mail addresses, IPv4 addresses, telephone, card, account and
social-security numbers, secret tokens, and people's names after a title or
starting with a common given name.

- The same value gets the same surrogate everywhere (coreference), however its
  digits are grouped and with or without a country code.  Parts of a name are
  mapped one by one, so "Mr Smith" and "John Smith" stay the same person, also
  where the text goes on with "Smith" alone.
- Surrogates keep length, letter case, separators and script; card and account
  numbers get valid check digits, given names keep their gender.
- Candidate surrogates are checked over the whole corpus: where two values meet
  in one surrogate, or a surrogate is somebody's real value, new ones are drawn.

Only DataFrame functions are used.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segwatch.llm.stage import store

#: Common given names, by gender and script.
GIVEN = {
    ("male", "latin"): "James John Robert Michael David William Thomas Daniel Peter Paul Hans Klaus Stefan Pierre Jean "
    "Michel Carlos Miguel Jose Antonio",
    ("female", "latin"): "Mary Patricia Jennifer Linda Elizabeth Susan Sarah Karen Anna Emma Ursula Monika Sabine Marie "
    "Sophie Camille Carmen Lucia Isabel Maria",
    ("male", "cyrillic"): "Иван Сергей Дмитрий Алексей Андрей Михаил Николай Павел",
    ("female", "cyrillic"): "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана",
}
#: Titles that stand before a name.
TITLES = "Mr Mrs Ms Miss Herr Frau Monsieur Madame Mme Señor Señora Sr Sra господин госпожа Господин Госпожа".split()

_NAME = r"\p{Lu}[\p{L}'’-]+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_GIVEN = "|".join(" ".join(GIVEN.values()).split())
#: Patterns by kind, in the order in which they are tried at a place.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "secret": r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,}+|AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk-[A-Za-z0-9]{20,}+)"
    r"(?![\p{L}\p{N}])",
    "ip": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\d|\.\d)",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "number": r"\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,5}(?!\d)"
    r"|(?<!\d)(?:0\d(?<gap>[ .-])\d\d(?:\k<gap>\d\d){3}|\d{13,19}|(?:\d{4}[ -]){3}\d{4}|\d{3}-\d{2}-\d{4}|(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!\d)",
    "name": rf"(?<!\p{{L}})(?:(?:{'|'.join(TITLES)})\.? {_NAME}(?: {_NAME})?|(?:{_GIVEN}) {_NAME})",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: What a text with any of them must hold: a quick test that spares most texts the search.
HINT = rf"@|\d\.\d|\d{{4}}|\+\d|\d\d[ .-]\d\d[ .-]\d\d|[A-Z]{{2}}\d\d|[0-9a-f]{{32}}|AKIA|gh[pousr]_|sk-|(?:{'|'.join([*TITLES, *_GIVEN.split('|')])})\.? \p{{Lu}}"


def _kind(value: Column) -> Column:
    """Which pattern found the value."""
    kind = F.when(value.contains("@"), "email").when(value.rlike(f"^(?:{PATTERNS['secret']})$"), "secret")
    for name in ("ip", "iban", "number"):
        kind = kind.when(value.rlike(f"^(?:{PATTERNS[name]})$"), name)
    return kind.otherwise("name")


def _lead(number: Column) -> Column:
    """What a telephone number may start with or lack: the country code and the zero before the area code."""
    long = (F.length(F.regexp_replace(number, r"\D", "")) > 12) & ~number.startswith("+")
    return F.when(long, "").otherwise(F.regexp_extract(number, r"^(?:\+(?:\d{1,3}(?=[ .(-])|1(?=\d{10}$)))?[ .(-]*0?", 0))


def _bare(value: Column, kind: Column) -> Column:
    """The value without what may differ between two mentions."""
    digits = F.regexp_replace(F.substr(value, F.length(_lead(value)) + 1), r"\D", "")
    return (
        F.when(kind == "email", F.lower(value)).when(kind == "number", digits)
        .when(kind == "iban", F.replace(value, F.lit(" "), F.lit(""))).otherwise(value)
    )


def _parts(value: Column) -> Column:
    """``(kind, bare)`` of what is looked up for a value: the words of a name, or the value itself."""
    kind = _kind(value)
    words = F.filter(F.split(value, " "), lambda w: ~F.rtrim(w, F.lit(".")).isin(TITLES))
    whole = F.array(F.struct(kind.alias("kind"), _bare(value, kind).alias("bare")))
    return F.when(kind == "name", F.transform(words, lambda w: F.struct(F.lit("name").alias("kind"), w.alias("bare")))).otherwise(whole)


def _letters(text: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substr(text, i, F.lit(1)))


def _pick(seed: Column, at: Column, n: int) -> Column:
    return F.pmod(F.xxhash64(seed, at), F.lit(n)).cast("int")


def _shaped(text: Column, seed: Column, hexadecimal: bool = False) -> Column:
    """Other characters of the same class in every place; signs stay."""

    def other(c: Column, i: Column) -> Column:
        def among(first: str, n: int) -> Column:
            return F.substr(F.lit("".join(map(chr, range(ord(first), ord(first) + n)))), _pick(seed, i, n) + 1, F.lit(1))

        return (
            F.when(c.rlike(r"\d"), among("0", 10))
            .when(c.rlike("[а-яё]"), among("а", 32)).when(c.rlike("[А-ЯЁ]"), among("А", 32))
            .when(c.rlike(r"\p{Ll}"), among("a", 6 if hexadecimal else 26)).when(c.rlike(r"\p{Lu}"), among("A", 26))
            .otherwise(c)
        )

    return F.when(text == "", text).otherwise(F.array_join(F.transform(_letters(text), other), ""))


def _check_sum(digits: Column) -> Column:
    """Luhn sum, the last digit counting once."""
    values = F.transform(F.reverse(_letters(digits)), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda s, d: s + d - F.when(d > 9, 9).otherwise(0)) % 10


def _number(digits: Column, seed: Column) -> Column:
    """Other digits after the first; a valid card number stays valid."""
    drawn = F.concat(F.substr(digits, F.lit(1), F.lit(1)), _shaped(F.substr(digits, F.lit(2)), seed))
    head = F.substr(drawn, F.lit(1), F.length(drawn) - 1)
    check = (10 - _check_sum(F.concat(head, F.lit("0")))) % 10
    card = (F.length(digits) > 12) & (_check_sum(digits) == 0)
    return F.when(card, F.concat(head, check.cast("string"))).otherwise(drawn)


def _iban(bare: Column, seed: Column) -> Column:
    """Another account in the same country, with the check digits that belong to it."""
    country, account = F.substr(bare, F.lit(1), F.lit(2)), _shaped(F.substr(bare, F.lit(5)), seed)
    rest = F.aggregate(
        _letters(F.concat(account, country, F.lit("00"))), F.lit(0),
        lambda r, c: F.when(c.rlike(r"\d"), r * 10 + F.ascii(c) - 48).otherwise(r * 100 + F.ascii(c) - 55) % 97,
    )
    return F.concat(country, F.lpad((98 - rest).cast("string"), 2, "0"), account)


def _surname(seed: Column, word: Column, more: Column) -> Column:
    """An invented surname in the word's script; Cyrillic ones keep the gender of their ending."""

    def spelled(syllables: str) -> Column:
        pool = F.array(*map(F.lit, syllables.split()))
        drawn = F.transform(F.sequence(F.lit(1), 3 + more), lambda i: F.get(pool, _pick(seed, i, len(syllables.split()))))
        return F.initcap(F.array_join(drawn, ""))

    latin = spelled("ba bel cor dan del fer gan hal jor kan lem lor mar mir nal nor pel ran rin sal ser tal tor val ven wil")
    cyrillic = spelled("ба бел вар гор дан зор кал лан мар мир нар пел рад сав тал фед")
    ending = F.when(word.endswith("а"), "ова").otherwise("ов")
    return F.when(word.rlike(r"\p{IsCyrillic}"), F.concat(cyrillic, ending)).otherwise(latin)


def _email(value: Column, seed: Column) -> Column:
    """Another mailbox below a domain name that is reserved for examples."""
    local, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    end = F.regexp_extract(host, r"\.(com|net|org)$", 1)
    label = _shaped(F.substring_index(host, ".", 1), F.concat(seed, F.lit("@")))
    return F.concat(_shaped(local, seed), F.lit("@"), label, F.lit(".example."), F.when(end == "", "com").otherwise(end))


def _given(secret: str) -> Column:
    """Map of given names to others of the same gender and script, no two to the same."""
    pairs = {}
    for group in GIVEN.values():
        order = sorted(group.split(), key=lambda n: hashlib.sha256(f"{secret}|{n}".encode()).digest())
        pairs |= dict(zip(order, order[1:] + order[:1]))
    return F.create_map(*[F.lit(x) for pair in pairs.items() for x in pair])


def _surrogate(secret: str) -> Column:
    """Surrogate of ``bare`` at the draw ``attempt``; late draws are longer, so there is always a free one."""
    seed = F.sha2(F.concat_ws("|", F.lit(secret), "kind", "bare", F.col("attempt").cast("string")), 256)
    more = F.floor(F.col("attempt") / 16).cast("int")
    bare, kind = F.concat("bare", F.repeat(F.lit("0"), more)), F.col("kind")
    octets = F.transform(F.split("bare", r"\."), lambda _, i: (1 + _pick(seed, i, 254)).cast("string"))
    return (
        F.when(kind == "email", _email(F.concat(F.repeat(F.lit("0"), more), "bare"), seed))
        .when(kind == "secret", F.when(F.col("bare").rlike("^[0-9a-f]+$"), _shaped(bare, seed, True)).otherwise(
            F.concat(F.substr("bare", F.lit(1), F.lit(4)), _shaped(F.substr(bare, F.lit(5)), seed))))
        .when(kind == "ip", F.array_join(octets, "."))
        .when(kind == "iban", _iban(bare, seed))
        .when(kind == "number", _number(bare, seed))
        .otherwise(_surname(seed, F.col("bare"), more))
    )


def surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """``(kind, bare, surrogate)``: one surrogate per entity, no two alike and none a real value.

    Rows that lose a check are drawn again until none is left.
    """
    fixed = None
    now = entities.select("kind", "bare").distinct().withColumn("attempt", F.lit(0))
    while True:
        drawn = store(now.withColumn("surrogate", _surrogate(secret)), "surrogates")
        real = entities.select("kind", F.col("bare").alias("surrogate")).distinct().withColumn("real", F.lit(True))
        taken = drawn.groupBy("kind", "surrogate").agg(F.min("bare").alias("owner")).join(real, ["kind", "surrogate"], "left")
        if fixed is not None:
            held = fixed.select("kind", "surrogate", F.lit(True).alias("held"))
            taken = taken.join(held, ["kind", "surrogate"], "left")
        free = F.col("real").isNull() & (F.col("held").isNull() if fixed is not None else F.lit(True))
        judged = drawn.join(taken.withColumn("free", free), ["kind", "surrogate"])
        judged = store(judged.withColumn("kept", F.col("free") & (F.col("bare") == F.col("owner"))), "judged")
        kept = judged.where("kept").select("kind", "bare", "surrogate")
        fixed = kept if fixed is None else store(fixed.unionByName(kept), "fixed_surrogates")
        now = judged.where("NOT kept").select("kind", "bare", (F.col("attempt") + 1).alias("attempt"))
        if now.isEmpty():
            return fixed


def _regrouped(value: Column, characters: Column) -> Column:
    """``characters`` with the separators of ``value`` (those beyond its places come last)."""
    kept = F.transform(
        _letters(value),
        lambda c, i: F.when(
            c.rlike("[0-9A-Z]"),
            F.substr(characters, F.length(F.regexp_replace(F.substr(value, F.lit(1), i + 1), "[^0-9A-Z]", "")), F.lit(1)),
        ).otherwise(c),
    )
    places = F.length(F.regexp_replace(value, "[^0-9A-Z]", ""))
    return F.concat(F.array_join(kept, ""), F.substr(characters, places + 1))


def _cased(value: Column, address: Column) -> Column:
    """An e-mail address with capitals where ``value`` has them, up to its first domain label."""
    last = F.instr(value, "@") + F.length(F.substring_index(F.substring_index(value, "@", -1), ".", 1))

    def as_written(c: Column, i: Column) -> Column:
        capital = (i < last) & F.substr(value, i + 1, F.lit(1)).rlike(r"\p{Lu}")
        return F.when(capital, F.upper(c)).otherwise(c)

    return F.array_join(F.transform(_letters(address), as_written), "")


def _spoken(found: Column) -> Column:
    """The words of all names among the values found in a text."""
    names = F.filter(found, lambda v: _kind(v) == "name")
    words = F.flatten(F.transform(names, lambda v: F.split(v, " ")))
    return F.array_distinct(F.filter(words, lambda w: ~F.rtrim(w, F.lit(".")).isin(TITLES)))


def _named_again(gap: Column, spoken: Column, known: Column, given: Column) -> Column:
    """Text between the values found, with single words of the names replaced like the names themselves."""
    word = rf"(?<!\p{{L}}){_NAME}"
    new = F.transform(
        F.regexp_extract_all(gap, F.lit(word), F.lit(0)),
        lambda w: F.when(F.array_contains(spoken, w), _name_word(w, known, given)).otherwise(w),
    )
    woven = F.zip_with(F.split(gap, word, -1), new, lambda rest, w: F.concat(rest, F.coalesce(w, F.lit(""))))
    return F.when(F.size(spoken) > 0, F.array_join(woven, "")).otherwise(gap)


def _name_word(word: Column, known: Column, given: Column) -> Column:
    return F.coalesce(F.element_at(given, word), F.element_at(known, F.concat(F.lit("name|"), word)), word)


def _rendered(value: Column, known: Column, given: Column) -> Column:
    """The surrogate of one mention, written like the mention."""
    kind = _kind(value)
    found = F.element_at(known, F.concat(kind, F.lit("|"), _bare(value, kind)))
    words = F.transform(F.split(value, " "), lambda w: _name_word(w, known, given))
    lead = _lead(value)
    return (
        F.when(kind == "name", F.array_join(words, " ")).when(kind == "email", _cased(value, found))
        .when(kind == "number", F.concat(lead, _regrouped(F.substr(value, F.length(lead) + 1), found)))
        .when(kind == "iban", _regrouped(value, found)).otherwise(found)
    )


def pseudonymise(docs: DataFrame, secret: str, text: str = "text", count: str | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all other columns and rows are unchanged.

    ``secret`` decides the surrogates: the same secret gives the same ones for
    the same corpus.  ``count`` names a column, added or replaced, with the
    number of values found.  Null and empty texts stay as they are, repeated
    rows are treated alike, and an empty table gives an empty result.  Texts without personal data are never shuffled.
    """
    rows, body = docs.select(F.struct(*docs.columns).alias("row")), F.col(f"row.`{text}`")
    found = F.when(body.rlike(HINT), F.regexp_extract_all(body, F.lit(ANY), F.lit(0)))
    marked = store(rows.withColumn("found", F.coalesce(found, F.array().cast("array<string>"))), "mentions")
    marked = marked.withColumn("body", body)
    hit = marked.where(F.size("found") > 0).withColumn("mark", F.sha2("body", 256))
    given = _given(secret)
    texts = hit.groupBy("mark").agg(F.first("found").alias("found"))
    parts = texts.select("mark", F.explode(F.array_distinct(F.flatten(F.transform("found", _parts)))).alias("part")).select(
        "mark", "part.*"
    )
    asked = store(parts.where((F.col("kind") != "name") | F.element_at(given, F.col("bare")).isNull()), "entities")
    pairs = asked.join(surrogates(asked, secret), ["kind", "bare"]).groupBy("mark").agg(
        F.map_from_entries(F.collect_list(F.struct(F.concat_ws("|", "kind", "bare"), "surrogate"))).alias("known")
    )
    pairs = store(pairs, "known_surrogates")  # so that the join can split the copies of one text
    empty = F.create_map().cast("map<string,string>")
    joined = hit.join(pairs, "mark", "left").withColumn("known", F.coalesce("known", empty))
    new = F.transform("found", lambda v: _rendered(v, F.col("known"), given))
    joined = joined.withColumn("spoken", _spoken(F.col("found")))
    woven = F.zip_with(
        F.split("body", ANY, -1), new,
        lambda gap, v: F.concat(_named_again(gap, F.col("spoken"), F.col("known"), given), F.coalesce(v, F.lit(""))),
    )
    done = joined.select("row", F.array_join(woven, "").alias("body"), F.size("found").alias("n")).unionByName(
        marked.where(F.size("found") == 0).select("row", "body", F.lit(0).alias("n"))
    )
    out = [F.col("body").alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns
           if c.lower() != (count or "").lower()]
    return done.select(*out, *([F.col("n").alias(count)] if count else []))
