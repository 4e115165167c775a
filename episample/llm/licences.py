"""Licence detection by ordered signature rules, in built-in functions only.

Texts are reduced to lower-case words with one space between them. Documents that hold none of
the keywords, one of which stands in all that a rule matches, are done at once. In the others each form of signature (name, short id, address,
notice) is searched with its rules in order of priority, so the first rule that fits a place
wins there; a detection inside the words of another form's detection is then dropped. All of it
happens within the row, without a shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Stands in no normalised text.
MARK = "\x01"
#: Phrases whose every place is counted, with their labels.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Licence families: label, name (as words), versions, place on the web.
FAMILIES = [
    ("apache", "apache(?: software)? licen[sc]e", "1.0 1.1 2.0", "apache org licenses license"),
    ("agpl", "(?:gnu )?affero general public licen[sc]e", "1.0 3.0", "gnu org licenses agpl"),
    ("lgpl", "(?:gnu )?(?:lesser|library) general public licen[sc]e", "2.0 2.1 3.0", "gnu org licenses lgpl"),
    ("gpl", "(?:gnu )?general public licen[sc]e", "1.0 2.0 3.0", "gnu org licenses gpl"),
    ("gfdl", "(?:gnu )?free documentation licen[sc]e", "1.1 1.2 1.3", "gnu org licenses fdl"),
    ("mpl", "mozilla public licen[sc]e", "1.0 1.1 2.0", "mozilla org mpl"),
    ("epl", "eclipse public licen[sc]e", "1.0 2.0", "eclipse org legal epl"),
    ("cpl", "common public licen[sc]e", "1.0", "opensource org licenses cpl"),
    ("cddl", "common development and distribution licen[sc]e", "1.0 1.1", "opensource org licenses cddl"),
    ("eupl", "european union public licen[sc]e", "1.0 1.1 1.2", "joinup ec europa eu eupl"),
    ("artistic", "artistic licen[sc]e", "1.0 2.0", "opensource org licenses artistic"),
    ("osl", "open software licen[sc]e", "1.0 1.1 2.0 2.1 3.0", "opensource org licenses osl"),
    ("afl", "academic free licen[sc]e", "1.1 1.2 2.0 2.1 3.0", "opensource org licenses afl"),
    ("ofl", "(?:sil )?open font licen[sc]e", "1.0 1.1", "scripts sil org ofl"),
    ("odbl", "open (?:data commons open )?database licen[sc]e", "1.0", "opendatacommons org licenses odbl"),
    ("odc-by", "open data commons attribution licen[sc]e", "1.0", "opendatacommons org licenses by"),
    ("pddl", "public domain dedication and licen[sc]e", "1.0", "opendatacommons org licenses pddl"),
    ("bsl", "boost software licen[sc]e", "1.0", "boost org license"),
    ("php", "php licen[sc]e", "3.0", "php net license"),
    ("python", "python software foundation licen[sc]e", "2.0", "docs python org license"),
    ("zpl", "zope public licen[sc]e", "1.1 2.0 2.1", "opensource org licenses zpl"),
    ("lppl", "latex project public licen[sc]e", "1.0 1.1 1.2 1.3", "latex project org lppl"),
    ("qpl", "q public licen[sc]e", "1.0", "opensource org licenses qpl"),
    ("upl", "universal permissive licen[sc]e", "1.0", "opensource org licenses upl"),
    ("cecill", "cecill(?: free software)? licen[sc]e", "1.0 1.1 2.0 2.1", "cecill info licences"),
    ("ecl", "educational community licen[sc]e", "1.0 2.0", "opensource org licenses ecl"),
    ("apsl", "apple public source licen[sc]e", "1.0 1.1 1.2 2.0", "opensource org licenses apsl"),
    ("mit", "(?:the )?(?:mit|expat|x11) licen[sc]e", "", "opensource org licenses mit"),
    ("isc", "(?:the )?isc licen[sc]e", "", "opensource org licenses isc"),
    ("zlib", "(?:the )?zlib(?: libpng)? licen[sc]e", "", "opensource org licenses zlib"),
    ("unlicense", "the unlicense", "", "unlicense org"),
    ("wtfpl", "do what the fuck you want to public licen[sc]e", "", "wtfpl net"),
    ("ms-pl", "microsoft public licen[sc]e", "", "opensource org licenses ms pl"),
    ("ms-rl", "microsoft reciprocal licen[sc]e", "", "opensource org licenses ms rl"),
    ("ncsa", "university of illinois ncsa open source licen[sc]e", "", "opensource org licenses ncsa"),
]
#: Short names that mean nothing else, so that a version after them is enough; others need to be called a licence.
CLEAR = {"agpl", "lgpl", "gpl", "gfdl", "mpl", "cddl", "eupl", "odbl", "lppl", "cecill", "cc0"}
#: Clauses of a Creative Commons licence: label and name (as words).
CREATIVE = [("by-nc-nd", "attribution non ?commercial no ?deriv(?:ative)?s"), ("by-nc-sa", "attribution non ?commercial share ?alike"),
            ("by-nc", "attribution non ?commercial"), ("by-nd", "attribution no ?deriv(?:ative)?s"),
            ("by-sa", "attribution share ?alike"), ("by", "attribution")]
#: Notices without a licence's name.
NOTICES = [
    ("bsd-4-clause", "all advertising materials mentioning features or use of this software"),
    ("bsd-3-clause", "neither the name of(?: \\S+){1,8} nor the names of its contributors"),
    ("bsd", "redistribution and use in source and binary forms with or without modification"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose"),
    ("public-domain", "(?:released|placed|dedicated)(?: in)?(?: to)? the public domain"),
    ("cc0", "no rights reserved"),
    ("reserved", "all rights reserved"),
    ("copyright", "copyright(?: c)? (?:19|20)[0-9]{2}"),
    ("proprietary", "may not be (?:copied|reproduced|distributed)(?: or \\S+)? without(?: \\S+){0,3} permission"),
]


def rules() -> dict[str, list[tuple[str, str, float]]]:
    """For each form of signature its rules, first the ones that win: label, pattern and how sure it is.

    Every version of a licence gives one rule a form, every licence one more without version.
    """
    families = [(label, name, versions.split(), place, label.replace("-", " ")) for label, name, versions, place in FAMILIES]
    families += [(f"bsd-{n}-clause", f"(?:{n}|{word}) clause bsd(?: licen[sc]e)?|bsd {n} clause licen[sc]e", [], f"opensource org licenses bsd {n} clause",
                  f"bsd {n} clause") for n, word in ((0, "zero"), (2, "two"), (3, "three"), (4, "four"))]
    families += [(f"cc-{c}", f"creative commons {name}", "1.0 2.0 2.5 3.0 4.0".split(), f"creativecommons org licenses {c.replace('-', ' ')}",
                  f"cc {c.replace('-', ' ')}") for c, name in CREATIVE]
    families += [("cc0", "creative commons zero", ["1.0"], "creativecommons org publicdomain zero", "cc0")]
    out: dict[str, list[tuple[str, str, float]]] = {"name": [], "id": [], "address": [], "notice": [(a, b, 0.6) for a, b in NOTICES]}
    for label, name, versions, place, short in families:
        for version in sorted(versions, key=lambda v: v.endswith(".0")):  # "2" would also fit the start of "2 1"
            major, minor = version.split(".")
            number = f"{major} {minor}" if minor != "0" else f"{major}(?: 0)?"
            out["name"].append((f"{label}-{version}", f"(?:{name})(?: international| unported| licen[sc]e)?(?: version| v)? v?{number}", 1.0))
            called = f"{short}(?: version)? ?v?{number}"
            if label not in CLEAR and not label.startswith("cc"):
                called = f"{called} licen[sc]ed?|licen[sc]ed? under(?: the)? {called}|spdx license identifier {called}"
            out["id"].append((f"{label}-{version}", called, 0.9))
            out["address"].append((f"{label}-{version}", f"{place}(?: v| license)? ?v?{number}", 1.0))
    for label, name, versions, place, short in families:
        out["name"].append((label, f"(?:{name})", 0.8))
        out["address"].append((label, place, 0.8))
        # A short name that is a common word needs its context.
        out["id"].append((label, short if label.startswith("cc") else f"spdx license identifier {short}|{short} licensed", 0.8))
    return out


def literals(pattern: str) -> set[str]:
    """Texts of which every match of a rule's pattern, with the spaces around it, holds at least one."""
    group = re.search(r"\(\?:([^()]*)\)(\?|\{[0-9,]+\})?", pattern)
    if group:
        inner = ["\0"] if group[2] else group[1].split("|")
        return set().union(*[literals(pattern[:group.start()] + own + pattern[group.end():]) for own in inner])
    fixed = [re.split(r"\[[^]]*\]|\\S\+|.\?|\0", f" {own} ") for own in pattern.split("|")]
    return {max((part[part.find(" "):] for part in parts if part.strip() and " " in part), key=lambda k: len(k.strip())) for parts in fixed}


def keywords() -> list[str]:
    """The beginnings of words, each after a space, one of which stands in every text with a signature."""
    found = set().union(*[literals(p) for own in rules().values() for _, p, _ in own], *map(literals, BASE))
    return sorted(k for k in found if not any(other in k for other in found - {k}))


def spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def places(line: Column, pattern: str) -> Column:
    """Each match of whole words: first word, word after the last, and the text."""
    whole = f"(?<= )(?:{pattern})(?= )"
    texts = F.regexp_extract_all(line, F.lit(whole), F.lit(0))
    none = F.array().cast("array<struct<first:int,next:int,text:string>>")
    # A mark before each match shows at which word it starts; the line begins with a space.
    words = F.split(F.regexp_replace(line, whole, f"{MARK}$0"), " ")
    firsts = F.filter(F.transform(words, lambda w, i: F.when(w.startswith(MARK), i - 1)), lambda i: i.isNotNull())
    found = F.zip_with(firsts, texts, lambda i, t: F.struct(i.alias("first"), (i + spaces(t) + 1).alias("next"), t.alias("text")))
    return F.when(F.size(texts) == 0, none).otherwise(found)


def detections_of(line: Column, form: int, own: list[tuple[str, str, float]]) -> Column:
    """What the rules of one form find, in order; ``back`` is the word after it, negated for sorting."""
    table = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(f"^(?:{p})$").alias("pattern"), F.lit(sure).alias("sure"))
                      for label, p, sure in own])

    def named(hit: Column) -> Column:
        rule = F.filter(table, lambda r: F.rlike(hit["text"], r["pattern"]))[0]
        return F.struct(hit["first"].alias("first"), (-hit["next"]).alias("back"), F.lit(form).alias("form"),
                        rule["label"].alias("label"), rule["sure"].alias("sure"))

    return F.transform(places(line, "|".join(p for _, p, _ in own)), named)


def detections(line: Column) -> Column:
    """What all rules find, without what lies inside another detection.

    Between detections of the same words the form that comes first wins.
    """
    found = [detections_of(line, form, own) for form, own in enumerate(rules().values())]
    ordered = F.array_sort(F.concat(*found))
    kind = "array<struct<first:int,back:int,form:int,label:string,sure:double>>"
    start = F.struct(F.lit(0).alias("reach"), F.array().cast(kind).alias("kept"))

    def keep(so_far: Column, d: Column) -> Column:
        inside = -d["back"] <= so_far["reach"]
        return F.struct(F.greatest(so_far["reach"], -d["back"]).alias("reach"),
                        F.when(inside, so_far["kept"]).otherwise(F.concat(so_far["kept"], F.array(d))).alias("kept"))

    return F.aggregate(ordered, start, keep, lambda s: s["kept"])


def scan_licences(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with n_words, base (places of base phrases) and detections.

    Null and empty texts have no words and no detections. Word positions count from 0.
    """
    text = F.coalesce(text_col, F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    line = F.regexp_replace(F.concat(F.lit(" "), F.translate(text, capitals, capitals.lower()), F.lit(" ")), SEPARATORS, " ")
    others = [c for c in docs.columns if c not in (text_col, "n_words", "base", "detections", "_line")]
    lined = docs.select(*others, line.alias("_line"))
    has = F.rlike("_line", F.lit(" (?:" + "|".join(k[1:] for k in keywords()) + ")"))
    return lined.select(*others, (spaces(F.col("_line")) - 1).cast("long").alias("n_words"), F.when(has, places(F.col("_line"), "|".join(BASE))).alias("base"),
                        F.when(has, detections(F.col("_line"))).alias("detections"))


def summary(found: DataFrame) -> DataFrame:
    """Adds n_base, first_word, last_word, base_labels, labels and score to :func:`scan_licences`.

    The score is the surest detection's; a base phrase alone gives 0.5.
    """
    names = F.create_map(*[F.lit(x) for pair in BASE.items() for x in pair])
    base = F.coalesce("base", F.array().cast("array<struct<first:int,next:int,text:string>>"))
    own = F.coalesce(F.transform("detections", lambda d: d["label"]), F.array().cast("array<string>"))
    base_labels = F.transform(base, lambda b: names[b["text"]])
    sure = F.coalesce(F.array_max(F.transform("detections", lambda d: d["sure"])), F.lit(0.0))
    return found.withColumns({
        "n_base": F.size(base).cast("long"),
        "first_word": F.array_min(F.transform(base, lambda b: b["first"])).cast("long"),
        "last_word": F.array_max(F.transform(base, lambda b: b["first"])).cast("long"),
        "base_labels": F.array_join(F.array_sort(F.array_distinct(base_labels)), ","),
        "labels": F.array_join(F.array_sort(F.array_union(base_labels, own)), ","),
        "score": F.greatest(sure, F.when(F.size(base) > 0, 0.5).otherwise(0.0)),
    })
