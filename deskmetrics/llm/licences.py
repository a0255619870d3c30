"""Finding licence texts and notices by the digest of their canonical form.

Case, punctuation, white space, line breaks, copyright statements, titles and
spellings that mean the same are levelled out first, so that copies which differ
in these alone share a digest.  A document matches a licence as a whole, or by a single line that is a
licence notice.  ``licence_texts`` holds full texts, in files named by SPDX identifier
(and edition, after an underscore).
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spellings that licence texts use for the same thing.
SAME = (
    ("licence", "license"), ("licenced", "licensed"), ("licencing", "licensing"), ("sublicence", "sublicense"),
    ("sub license", "sublicense"), ("noninfringement", "non infringement"), ("noncommercial", "non commercial"),
    ("organisation", "organization"), ("favour", "favor"), ("honour", "honor"), ("judgement", "judgment"),
    ("whilst", "while"), ("acknowledgement", "acknowledgment"), ("v2", "version 2"), ("v3", "version 3"),
    ("gplv2", "gpl 2"), ("gplv3", "gpl 3"), ("lgplv3", "lgpl 3"), ("agplv3", "agpl 3"), ("sharealike", "share alike"),
    ("noderivatives", "no derivatives"), ("noderivs", "no derivatives"), ("https", "http"),
)

MIT_TEXT = """MIT License
Copyright (c) <year> <copyright holders>
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_TEXT = """ISC License
Copyright (c) <year> <copyright holders>
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

#: How notices name each licence, without the words in ``FILLER``.
NAMES = {
    "MIT": ("MIT", "Expat", "MIT Expat", "X11 MIT"),
    "ISC": ("ISC",),
    "0BSD": ("0BSD", "BSD Zero Clause", "Zero Clause BSD"),
    "Apache-2.0": ("Apache 2.0", "Apache 2", "Apache Foundation 2.0", "ASL 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "BSD 2-Clause Simplified", "FreeBSD"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "Revised BSD", "BSD 3-Clause New or Revised"),
    "MPL-1.1": ("Mozilla 1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla 2.0", "Mozilla 2", "MPL 2.0", "MPL 2"),
    "BSL-1.0": ("Boost 1.0", "Boost", "BSL 1.0"),
    "Zlib": ("Zlib",),
    "Unlicense": ("Unlicense",),
    "Unicode-3.0": ("Unicode 3", "Unicode 3.0"),
    "Artistic-1.0-Perl": ("Artistic 1.0 Perl",),
    "CC0-1.0": ("CC0 1.0", "CC0", "CC0 1.0 Universal", "Creative Commons Zero 1.0", "Creative Commons Zero 1.0 Universal",
                "Creative Commons CC0 1.0", "Creative Commons CC0 1.0 Universal"),
}
for short, long, versions in (("GPL", "General", "1 2 3"), ("LGPL", "Lesser General", "2.1 3"), ("LGPL", "Library General", "2"),
                              ("AGPL", "Affero General", "3"), ("GFDL", "Free Documentation", "1.1 1.2 1.3")):
    for v in versions.split():
        full = v if "." in v else f"{v}.0"
        spelt = [f"{name} {x}" for name in (short, f"GNU {short}", f"GNU {long}", f"GNU {long} {short}") for x in {v, full}]
        NAMES[f"{short}-{full}-only"] = tuple(spelt)
        NAMES[f"{short}-{full}-or-later"] = tuple(f"{x} {later}" for x in spelt for later in (
            "or later", "or any later", "or at your option any later", "or newer")) + tuple(f"{x}+" for x in spelt)
for short, long in (("BY", "Attribution"), ("BY-SA", "Attribution ShareAlike"), ("BY-NC", "Attribution NonCommercial"),
                    ("BY-ND", "Attribution NoDerivatives"), ("BY-NC-SA", "Attribution NonCommercial ShareAlike"),
                    ("BY-NC-ND", "Attribution NonCommercial NoDerivatives")):
    for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{short}-{v}"] = tuple(f"{x} {v}" for x in (
            f"CC {short}", f"Creative Commons {short}", f"Creative Commons {long}", f"Creative Commons {long} CC {short}")) + (
            f"Creative Commons {long} {v} CC {short} {v}",)

#: The start of a notice in canonical form, and what may follow the licence's name.
GRANT = (r"^(?:spdx license identifier |license |(?:(?:(?:this|these|the|all|our|its|your) )?(?:\w+ ){0,4}?(?:is|are|was) )?(?:(?:hereby|also|made|free) )*"
         r"(?:licensed|sublicensed|released|distributed|published|available|provided|shared|offered|covered|usable|redistributable) "
         r"(?:to you )?(?:under|by|with|subject to) )")
TAIL = r" (?:see|you may|for details|a copy) .*$"
#: Words that notices use or leave out at will.
FILLER = (r"\b(?:as published by the free software foundation|the|an?|terms|and|conditions|of|either|version|license|public|software"
          r"|international|unported|generic|only)\b ?")


def known_texts() -> list[tuple[str, str]]:
    """SPDX identifier and text of every known licence and notice.

    What follows a licence's terms (how to apply it) is often left out, and so is the line that ends them.
    """
    out = [("MIT", MIT_TEXT), ("ISC", ISC_TEXT)]
    for file in files(__package__).joinpath("licence_texts").iterdir():
        if file.name.endswith(".txt"):
            name, text = file.name.removesuffix(".txt").split("_")[0], file.read_text("utf-8")
            terms, end, rest = text.partition("ADDENDUM: How to use" if name.startswith("GFDL") else "END OF TERMS AND CONDITIONS")
            notice = rest[rest.find("Licensed under the Apache"):] if name == "Apache-2.0" else ""
            out += [(name, x) for x in {text, terms, terms + end, terms + end + "\n" + notice}]
    return out + [(name, f"Licensed under {x}") for name, spelt in NAMES.items() for x in spelt]


#: A line that says whose work it is: the word or sign with a year, a sign or a placeholder after it, or names of a group.
STATEMENT = (r"^\W*(?:portions )?(?:(?:copyright\b|\(c\)|©|&copy;)\W*(?:\(c\)|©|&copy;|\d{4}\b|[<\[{]|copyright\b)"
             r"|copyright\b.*\b(?:authors|contributors|developers|et al)\b\W*(?:all rights reserved\W*)?$).*")
#: Names of short licences that often stand above their text, and the rest of a copyright statement.
TITLE = r"^(?:reserved |(?:the |an? )?(?:(?:mit|isc|bsd|expat|x11|zlib|new|revised|modified|simplified|original|or|[0-4] clause) )*license (?:(?:mit|isc|bsd|expat|x11) )*)+(?=\S)"


#: Where copies of long or much adapted texts differ: words that such a text holds, what to look for, and what to put there.
ADDRESS = (r"\b(?:(?:(?:(?:free )?software )?foundation )?inc )?(?:http fsf org ?|(?:(?:51|59|675|franklin|temple|mass|street|st|place|ave"
           r"|suite|330|fifth|5th|floor|boston|cambridge|ma|0\d{4}|130[17]) )*usa\b ?)")
VERBATIM = ""
for word in "everyone is permitted to copy and distribute verbatim copies of this license".split():
    VERBATIM = f"(?:{VERBATIM}{word} )?"
VARIANTS = (
    ("free software foundation", ADDRESS, ""),
    ("free software foundation", "gnu org philosophy", "gnu org licenses"),
    ("derivative works", r"\b[a-d] (you must |if the work includes a notice )", "$1"),
    ("changing it is not allowed", VERBATIM + "document but changing it is not allowed ?", ""),
    ("redistribution and use in source", r"\b(?:[1-4a-d]|i{1,3}) (redistributions |neither the name|the names? of )", "$1"),
    ("redistribution and use in source", r"(?:neither )?the names? .{1,200}? may (?:not )?be used to endorse", "no name may be used to endorse"),
    ("redistribution and use in source", r"provided by .{1,200}? as is", "provided as is"),
    ("redistribution and use in source", r"in no event shall .{1,200}? be liable", "in no event shall anyone be liable"),
)


def canonical_lines(text: Column) -> Column:
    """The text's lines in canonical form, without empty lines and copyright statements."""
    def level(line: Column) -> Column:
        line = F.regexp_replace(F.regexp_replace(F.lower(line), STATEMENT, ""), r"^\W*(?:all )?rights reserved\b", "")
        line = F.regexp_replace(line, r"(?<=\d)\+", " or later ")
        line = F.concat(F.lit(" "), F.regexp_replace(line, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
        for a, b in SAME:
            line = F.replace(line, F.lit(f" {a} "), F.lit(f" {b} "))
        return F.trim(F.regexp_replace(line, " +", " "))

    return F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), r"[\n\r]+"), level), lambda x: x != "")


def canonical_text(lines: Column) -> Column:
    """Canonical lines as one text, the same however it was wrapped, without a title above it."""
    def level(text: Column, rule: Column) -> Column:
        return F.when(text.contains(rule["words"]), F.regexp_replace(text, rule["pattern"], rule["same"])).otherwise(text)

    rules = F.array(*[F.struct(*[F.lit(x).alias(k) for k, x in zip(("words", "pattern", "same"), rule)]) for rule in VARIANTS])
    return F.aggregate(rules, F.regexp_replace(F.array_join(lines, " "), TITLE, ""), level)


def canonical_notice(line: Column) -> Column:
    """A canonical line in the form that notices of one licence share; other lines stay as they are."""
    named = F.regexp_replace(F.regexp_replace(line, GRANT, ""), TAIL, "")
    return F.when(line.rlike(GRANT), F.concat(F.lit("under "), F.trim(F.regexp_replace(named, FILLER, "")))).otherwise(line)


def digest(canonical: Column) -> Column:
    return F.sha2(canonical, 256)


def scan(docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licences that every document holds.

    Columns: ``id_col``, ``digest`` (of the whole canonical text), ``whole`` (the licence
    whose entire text the document is, or null) and ``notices`` (licences with a one-line text that
    stands on a line of its own, by name).  ``known`` has columns ``licence`` and ``text``, by default
    those of ``known_texts``; where equal texts have several names, the first by name counts.  Null, empty and
    unmatched texts have no licence.  Repeated rows stay.

    The known licences are few: their canonical forms are read to the driver
    and sent to every task, so documents are never shuffled.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(known_texts(), "licence string, text string") if known is None else known
    rows = known.where("licence is not null").select("licence", canonical_lines(F.col("text")).alias("lines")).where("size(lines) > 0").select(
        "licence", digest(canonical_text(F.col("lines"))).alias("digest"),
        F.when(F.size("lines") == 1, canonical_notice(F.col("lines")[0])).alias("notice")).orderBy(F.desc("licence")).collect()
    digests = spark.createDataFrame(list({r["digest"]: r["licence"] for r in rows}.items()), "digest string, text_of string")
    notices = {r["notice"]: r["licence"] for r in rows if r["notice"]}
    keys, values = (F.lit(list(x)) if notices else F.array().cast("array<string>") for x in (notices, notices.values()))
    found = F.array_intersect(F.transform("lines", canonical_notice), keys)
    return (docs.select(F.col(id_col), canonical_lines(F.col(text_col)).alias("lines"))
            .select(id_col, digest(canonical_text(F.col("lines"))).alias("digest"), F.size("lines").alias("n_lines"),
                    F.array_sort(F.array_distinct(F.transform(found, lambda x: F.get(values, F.array_position(keys, x).cast("int") - 1))))
                    .alias("notices"))
            .join(F.broadcast(digests), "digest", "left")
            .select(id_col, "digest", F.coalesce("text_of", F.when(F.col("n_lines") == 1, F.get("notices", F.lit(0)))).alias("whole"), "notices"))
