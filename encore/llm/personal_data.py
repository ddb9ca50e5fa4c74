"""Personal data in text: fixed formats, and the rest by weak supervision.

E-mail and IP addresses, payment cards and phone numbers have formats that
decide alone.  Secrets, names of people and postal addresses have none.  For
each of these kinds, three weak labelers vote on every candidate: its shape, a
gazetteer, and what stands before it.  Expectation maximisation learns from
their agreement how far each can be trusted, and the resulting soft labels
train the classifier that decides.

Candidates are drawn widely.  For secrets they are the values that follow a
name such as ``pin`` or ``password``, account and social security numbers, and
long words with digits; for names and addresses, capitalised words in a row,
those of an address next to a house number.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.storage import stored

#: Formats in reporting order.  Each starts where its first run of characters
#: does and never gives back what it took, so long texts take linear time.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SECRET, ADDRESS, NAME = "secret", "address", "name"
SECRET_NAMES = "password|passwd|pwd|passphrase|passwort|contraseña|token|secret|api[ _-]?key|access[ _-]?key|private[ _-]?key|credential|pin|ssn|passport|iban"
_SECRET_NAME = rf"(?i:{SECRET_NAMES})(?:[ _-](?i:key|code|number|no))?"
#: After a verb, plain words don't count: "the password is required".
_ANNOUNCED = rf"(?=[aciptsACIPTS])(?<![A-Za-z]){_SECRET_NAME}[\"']?(?:[ ]*+[=:][ ]*+|[ ](?i:is|ist|est|es)[ ](?=[\"']|[^\s.,;:!?]*[^\p{{L}}\s.,;:!?]))"
_IBAN = r"[A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
_SSN = r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
#: A value in quotes ends with them.  Without, it ends at a blank, unless more
#: groups of digits or the words of a passphrase follow.
_VALUE = (rf"(?:\"[^\"\n]++(?=\")|'[^'\n]++(?=')|{_IBAN}|[0-9][0-9-]*+(?:[ ][0-9-]{{2,}}+)*+(?![^\s.,;:!?)\"'])"
          r"|(?<=(?i:passphrase)[\"']?[ ]?[=:][ ]?)[^\s.,;:\"']++(?:[ ][^\s.,;:\"']++)*+|[^\s\"',;]*[^\s\"',;.:!?)])")
_LONG_WORD = r"(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{9,}+"
_SECRETS = rf"{_ANNOUNCED}{_VALUE}|(?<![A-Za-z0-9])(?:{_IBAN}|{_SSN}|{_LONG_WORD})"

_CAPITALISED = r"\p{Lu}[\p{L}'’-]*+"
_TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Herrn|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra"
#: Capitalised words that stand before names without being part of them.
_OPENINGS = (f"{_TITLES}|Dear|Liebe|Lieber|Cher|Chère|Name|Nom|Nombre|Signed|Contact|Author|Patient|Customer|The|This|That|A|An|In|On|At|Of|For|From|To|By|With|"
             "And|But|Or|If|It|He|She|We|You|They|When|Where|What|How|Der|Die|Das|Ein|Eine|Und|Im|Am|Le|La|Les|Un|Une|Et|El|Los|Las|Una")
_NAMES = (rf"(?=\p{{Lu}})(?:(?<![\p{{L}}'’-])(?!(?:{_OPENINGS})(?!\p{{L}})){_CAPITALISED}(?:[ ](?:(?:van|von|de|der|den|del|la|di|bin|al)[ ]){{0,2}}(?:\p{{Lu}}\.[ ])?{_CAPITALISED}){{1,3}}+"
          rf"|(?<=(?<!\p{{L}})(?:{_TITLES})\.?[ ]){_CAPITALISED})")
_NAME_CUE = rf"(?:(?<!\p{{L}})(?:{_TITLES}|Dear|Liebe|Lieber|Cher|Chère)\.?|(?<!\p{{L}})(?i:name(?: is)?|nom|nombre|signed|contact|author|patient|customer)[ ]?:?)[ ]$"
_GIVEN_NAME = ("^(?:James|John|Robert|Michael|William|David|Richard|Joseph|Thomas|Charles|Daniel|Matthew|Mark|Paul|Andrew|George|Peter|Mary|Patricia|Jennifer|"
               "Linda|Elizabeth|Barbara|Susan|Jessica|Sarah|Karen|Emma|Olivia|Anna|Alice|Jane|Laura|Julia|Hans|Klaus|Jürgen|Wolfgang|Stefan|Andreas|Ursula|Monika|"
               "Sabine|Petra|Jean|Pierre|Michel|Jacques|François|Marie|Nathalie|Isabelle|Sophie|Claire|José|Juan|Antonio|Manuel|Carlos|Luis|María|Carmen|Ana|Lucía|"
               r"Mohammed|Muhammad|Ahmed|Ali|Fatima|Wei|Yuki|Priya|Raj|Ivan|Olga|Maria|Marco|Giulia)(?!\p{L})")
_NO_PERSON = (r"(?<!\p{L})(?:Street|Road|Avenue|Lane|Square|Park|Lake|River|City|County|University|College|School|Company|Inc|Ltd|GmbH|Corporation|Bank|"
              r"Association|Museum|Church|Hospital|States|Kingdom|Republic|Chapter|Section|Table|Figure)(?!\p{L})|^[^\p{Ll}]*$")

_STREET = (r"(?i)(?<!\p{L})(?:street|st|road|rd|avenue|ave|lane|ln|drive|dr|boulevard|blvd|court|square|terrace|way|rue|chemin|quai|impasse|place|calle|avenida|"
           r"plaza|paseo)(?!\p{L})|(?:straße|strasse|str\.|weg|platz|gasse|allee)(?!\p{L})")
_POSTCODE = r"(?:[0-9]{4,5}(?![0-9])|[A-Z]{1,2}[0-9][A-Z0-9]?[ ][0-9][A-Z]{2}(?![A-Za-z0-9]))"
_TOWN = rf"(?:,?[ ]{_POSTCODE}(?:[ ]{_CAPITALISED})*+|,[ ]{_CAPITALISED}(?![0-9])(?:[ ]{_CAPITALISED}(?![0-9]))*+){{0,4}}+"
_ADDRESSES = (rf"(?=[0-9\p{{Lu}}])(?:(?<![\p{{L}}0-9.,+-])[0-9]{{1,5}}[A-Za-z]?,?[ ](?:(?:rue|avenue|boulevard|place|chemin|quai|impasse)[ ](?:(?:de|du|des|la)[ ]){{0,2}})?"
              rf"{_CAPITALISED}(?:[ ]{_CAPITALISED})*+\.?{_TOWN}"
              rf"|(?<![\p{{L}}'’-])(?!(?:{_OPENINGS})(?!\p{{L}})){_CAPITALISED}(?:[ ](?:(?:de|del|la|der)[ ]){{0,2}}{_CAPITALISED}){{0,3}}+\.?,?[ ][0-9]{{1,4}}[a-z]?(?![\p{{L}}0-9]){_TOWN})")
_ADDRESS_CUE = r"(?i)(?<!\p{L})(?:address|adresse|anschrift|dirección|lives? at|located at|ship to|deliver to|resides at|wohnt in|wohnhaft|habite(?: au)?)[ ]?:?[ ]$"
_NO_ADDRESS = (r"(?<!\p{L})(?:January|February|March|April|May|June|July|August|September|October|November|December|Januar|Februar|März|Mai|Juni|Juli|Oktober|"
               r"Dezember|Chapter|Section|Table|Figure|Page|Version|Part|Kapitel|Seite)(?!\p{L})")
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_FOUND = "array<struct<start:int,end:int,value:string,before:string>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _placed(pairs: Column, start: Column) -> Column:
    """Spans of consecutive ``value, gap`` pairs, the first gap at ``start``."""
    def add(acc: Column, pair: Column) -> Column:
        at = acc["at"] + F.length(pair["gap"])
        end = at + F.length(pair["value"])
        span = F.struct(at.alias("start"), end.alias("end"), pair["value"].alias("value"), F.right(pair["gap"], F.lit(30)).alias("before"))
        return F.struct(end.alias("at"), F.array_append(acc["found"], span).cast(_FOUND).alias("found"))

    return F.aggregate(pairs, F.struct(start.alias("at"), F.array().cast(_FOUND).alias("found")), add, lambda acc: acc["found"])


def _placed_in_blocks(pairs: Column) -> Column:
    """Spans of all pairs.  Appending copies an array, so many pairs are
    placed in blocks, as many as a block has pairs."""
    size = F.ceil(F.sqrt(F.size(pairs))).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), size - 1), lambda k: F.slice(pairs, k * size + 1, size))

    def place(blocks: Column) -> Column:
        lengths = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda n, pair: n + F.length(pair["gap"]) + F.length(pair["value"])))
        starts = F.aggregate(lengths, F.array(F.lit(0)), lambda acc, n: F.array_append(acc, F.element_at(acc, -1) + n))
        return F.flatten(F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(blocks)), _placed))

    return _with(blocks, place)


def find_spans(text: Column, pattern: str, needs: str = "") -> Column:
    """All matches from left to right with their place in code points and the
    30 characters before them.  Texts without ``needs`` aren't searched."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(values, F.split(text, pattern, -1), lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    # Behind the last match there is one more gap.
    pairs = F.filter(pairs, lambda pair: pair["value"].isNotNull())
    found = F.when(text.rlike(pattern), _with(pairs, _placed_in_blocks))
    found = F.when(F.contains(text, F.lit(needs)), found) if needs else found
    return F.coalesce(found, F.array().cast(_FOUND))


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _named_span(span: Column, kind: str) -> Column:
    rank = [*FORMATS, *LEARNED].index(kind)
    return F.struct(span["start"].alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end"), F.lit(kind).alias("kind"))


def _of_format(text: Column, kind: str) -> Column:
    found = find_spans(text, FORMATS[kind], {"email": "@", "phone": "+"}.get(kind, ""))
    return F.transform(F.filter(found, lambda s: is_valid(kind, s["value"])), lambda s: _named_span(s, kind))


def _count_of(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _evidence(span: Column, votes: list[Column], features: dict[str, Column]) -> Column:
    """The votes on a candidate (1, 0, or -1 for none) and the features that
    the final classifier sees, without those that are null."""
    named = [F.concat(F.lit(f"{name} "), feature.cast("string")) for name, feature in features.items()]
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), F.array(*[v.cast("int") for v in votes]).alias("votes"), F.array_compact(F.array(*named)).alias("features"))


def _secret_evidence(span: Column) -> Column:
    # What announces the value belongs to the text before it.
    lead = F.regexp_extract(span["value"], rf"^{_ANNOUNCED}[\"']?", 0)
    value, before = F.substring(span["value"], F.length(lead) + 1, F.length(span["value"])), F.right(F.concat(span["before"], lead), F.lit(30))
    digits_only = value.rlike("^[0-9]+$")
    named = before.rlike(rf"(?:^|[^A-Za-z]){_SECRET_NAME}(?:[ ](?i:is|ist|est|es))?[^A-Za-z0-9]*$")
    marked = before.rlike("[=:][ ]*[\"']?$")
    mixed = value.rlike("^(?=.*[0-9].*[A-Za-z].*[0-9])")
    shape = F.when(digits_only | value.rlike(r"^\p{L}?\p{Ll}*$"), 0).when(mixed & (F.length(value) >= 12) | value.rlike(rf"^(?:{_IBAN}|{_SSN})$"), 1).otherwise(-1)
    placed = F.struct((span["start"] + F.length(lead)).alias("start"), span["end"].alias("end"))
    return _evidence(placed, [shape, named, marked], {
        "length": F.least(F.floor(F.length(value) / 4), F.lit(12)), "digits only": digits_only, "hexadecimal": value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"),
        "named": named, "before": F.translate(F.right(before, F.lit(1)), "0123456789", "0000000000").rlike("[=:\"']")})


def _if_voted(vote: Column) -> Column:
    """A vote as a feature; an abstention says nothing."""
    return F.when(vote >= 0, vote)


def _name_evidence(span: Column) -> Column:
    value = span["value"]
    shape = F.when(value.rlike(_NO_PERSON), 0).when(value.rlike(r"[ ](?:\p{Lu}\.|van|von|de|bin)[ ]"), 1).otherwise(-1)
    given, cue = F.when(value.rlike(_GIVEN_NAME), 1).otherwise(-1), F.when(span["before"].rlike(_NAME_CUE), 1).otherwise(-1)
    return _evidence(span, [shape, given, cue], {"shape": _if_voted(shape), "given name": _if_voted(given), "cue": _if_voted(cue)})


def _address_evidence(span: Column) -> Column:
    value = span["value"]
    shape = F.when(value.rlike(_NO_ADDRESS), 0).when(value.rlike(rf"[ ,]{_POSTCODE}(?:[ ]\p{{Lu}}|$)") & value.rlike("[0-9][^0-9]+[0-9]"), 1).otherwise(-1)
    street, cue = F.when(value.rlike(_STREET), 1).otherwise(-1), F.when(span["before"].rlike(_ADDRESS_CUE), 1).otherwise(-1)
    return _evidence(span, [shape, street, cue], {"shape": _if_voted(shape), "street": _if_voted(street), "cue": _if_voted(cue)})


#: Candidates and their evidence by kind.  Where two overlap, the first wins.
LEARNED = {SECRET: (_SECRETS, _secret_evidence), ADDRESS: (_ADDRESSES, _address_evidence), NAME: (_NAMES, _name_evidence)}


def learn_reliabilities(patterns: Mapping[tuple[int, ...], int], *, steps: int = 100, prior: float = 0.3) -> dict[tuple[int, ...], float]:
    """The probability of being real for each pattern of votes, from how
    often each occurs, by expectation maximisation: voters are independent
    given the truth, and each has its own rates of right and wrong votes."""
    total = sum(patterns.values())
    voters = range(len(next(iter(patterns), ())))
    rates = [{c: {1: 0.7 if c else 0.1, 0: 0.1 if c else 0.7, -1: 0.2} for c in (1, 0)} for _ in voters]
    belief: dict[tuple[int, ...], float] = {}
    for _ in range(steps):
        for votes in patterns:
            yes, no = (p * math.prod(rates[i][c][votes[i]] for i in voters) for c, p in ((1, prior), (0, 1 - prior)))
            belief[votes] = yes / (yes + no)
        for c in (1, 0):
            weight = {v: n * (belief[v] if c else 1 - belief[v]) for v, n in patterns.items()}
            for i in voters:
                for vote in (1, 0, -1):
                    rates[i][c][vote] = (sum(w for v, w in weight.items() if v[i] == vote) + 0.1 * (1 + 5 * (vote == c))) / (sum(weight.values()) + 0.8)
        prior = (sum(n * belief[v] for v, n in patterns.items()) + 0.3) / (total + 1)
    return belief


def _train_classifier(candidates: DataFrame) -> Callable[[Column], Column] | None:
    """Tells of a candidate whether it is what it seems, from its features;
    nothing if there are no candidates."""
    # 27 vote patterns and a few dozen features at most.
    patterns = {tuple(r["votes"]): r["n"] for r in candidates.groupBy("c.votes").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not patterns:
        return None
    belief = learn_reliabilities(patterns)
    of_votes = F.create_map(*[x for v, p in belief.items() for x in (F.lit("".join(map(str, v))), F.lit(p))])
    soft = F.element_at(of_votes, F.concat_ws("", F.col("c.votes").cast("array<string>")))
    rows = candidates.select(soft.alias("p"), F.explode("c.features").alias("feature")).groupBy("feature").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect()
    yes = sum(n * belief[v] for v, n in patterns.items()) + 1
    no = sum(patterns.values()) + 2 - yes
    weights = F.create_map(*[x for r in rows for x in (F.lit(r["feature"]), F.lit(math.log((r["yes"] + 1) / (yes + 1)) - math.log((r["no"] + 1) / (no + 1))))])
    return lambda c: F.aggregate(c["features"], F.lit(math.log(yes / no)), lambda acc, f: acc + F.coalesce(F.element_at(weights, f), F.lit(0.0))) > 0


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _without_overlaps(spans: DataFrame) -> DataFrame:
    """The spans of each ``key`` that stand alone: those of a fixed format,
    then kind by kind those that overlap none so far.  Spans of one learned kind
    never overlap each other.  Only neighbours are compared."""
    place = ["s.start", "s.end", "s.rank"]
    before = Window.partitionBy("key").orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("key").orderBy(*map(F.desc, place)).rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("free", F.col("s.kind").isin(*FORMATS))
    for kind in LEARNED:
        reached = F.coalesce(F.max(F.when(F.col("free"), F.col("s.end"))).over(before), F.lit(0))
        following = F.min(F.when(F.col("free"), F.col("s.start"))).over(after)
        alone = (reached <= F.col("s.start")) & (following.isNull() | (following >= F.col("s.end")))
        spans = spans.withColumns({"alone": alone}).withColumn("free", F.col("free") | ((F.col("s.kind") == kind) & F.col("alone")))
    return spans.where("free").select("key", "s")


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_email, n_ip, n_card, n_phone, base_sha256, spans`` of every
    row, null texts as empty.

    Spans are ``kind:start:end`` by start, then kind; ``base_sha256`` is the
    hash of those with a fixed format.  Secrets, addresses and names that
    overlap one of these, or each other in this order, aren't reported.
    """
    text = F.col("text")
    base = F.flatten(F.array(*[_of_format(text, kind) for kind in FORMATS]))
    candidates = [F.transform(find_spans(text, pattern), evidence).alias(f"{kind}_candidates") for kind, (pattern, evidence) in LEARNED.items()]
    found = stored(docs.select(F.monotonically_increasing_id().alias("key"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
                   .select("key", "id", base.alias("base"), *candidates), "personal-data")
    spans = found.select("key", F.explode("base").alias("s"))
    for kind in LEARNED:
        each = found.select("key", F.explode(f"{kind}_candidates").alias("c"))
        accepted = _train_classifier(each)
        if accepted is not None:
            spans = spans.unionByName(each.where(accepted(F.col("c"))).select("key", _named_span(F.col("c"), kind).alias("s")))
    alone = _without_overlaps(spans).groupBy("key").agg(_joined(F.collect_list("s")).alias("spans"))
    counts = [_count_of("base", kind).alias(f"n_{kind}") for kind in FORMATS]
    judged = found.select("key", "id", *counts, F.sha2(_joined(F.col("base")), 256).alias("base_sha256")).join(alone, "key", "left")
    return judged.select(F.col("id").alias(id_col), *(f"n_{kind}" for kind in FORMATS), "base_sha256", F.coalesce("spans", F.lit("")).alias("spans"))
