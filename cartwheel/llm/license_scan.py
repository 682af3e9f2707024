"""Licences of files, from their own notices or from the folders they lie in.

Lines that speak of a licence, and whole licence files, are compared with templates of known
licences by the cosine of their sparse TF-IDF vectors. A file without a notice of its own
takes the licence of the nearest folder above it that holds a licence file. Everything is
built-in column functions and joins on folder paths.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import broadcast_if_small
from cartwheel.session import materialized

#: Titles of the GNU licences with their versions and dates, by SPDX identifier.
GNU_TITLES = {
    "GPL-1.0": "GNU General Public License Version 1, February 1989",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
}
#: Usual wordings of licence notices, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Apache License Version 2.0, January 2004",
        "Apache License Version 2.0, January 2004. Terms and conditions for use, reproduction, and distribution",
    ],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "MPL-1.1": ["Mozilla Public License Version 1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "MPL-2.0": ["Mozilla Public License Version 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0 Universal", "Creative Commons Legal Code CC0 1.0 Universal"],
    "Artistic-1.0": ["The Artistic License Preamble"],
}
for _name, _title in GNU_TITLES.items():
    _family, _version = _title.split(" Version ")
    _number = _version.split(",")[0]
    TEMPLATES[_name] = [
        _title,
        f"This program is licensed under the {_family}, version {_number}",
        f"You can redistribute it and/or modify it under the terms of the {_family}, version {_number}",
        f"under the terms of the {_family} as published by the Free Software Foundation; either version {_number} of the License, or",
    ]

#: Lower-case strings of which a notice holds one.
HINTS = ("licen", "copyright", "spdx", "redistribut", "permission is hereby", "public domain", "creative commons")
#: Lines at the start of a licence file that hold its title.
TITLE_LINES = 3
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|copyright|notice|unlicense)([.-][a-z0-9.-]*)?$"
#: Cosine from which a notice counts as a template's licence.
MIN_COSINE = 0.55
#: Cosine from which the first lines of a licence file are taken for its title.
MIN_TITLE_COSINE = 0.8

_TERM = r"[a-z]+|[0-9]+(?:\.[0-9]+)?"


def template_vectors() -> tuple[list[str], dict[str, float], dict[str, list[float]]]:
    """Licence of each template, term rarities, and per term its weight in every unit vector."""
    names = [name for name, texts in TEMPLATES.items() for _ in texts]
    terms = [set(re.findall(_TERM, t.lower())) for texts in TEMPLATES.values() for t in texts]
    spread = Counter(t for found in terms for t in found)
    rarity = {t: 1 + math.log(len(names) / n) for t, n in spread.items()}
    norms = [math.sqrt(sum(rarity[t] ** 2 for t in found)) for found in terms]
    return names, rarity, {t: [rarity[t] / n if t in found else 0.0 for found, n in zip(terms, norms, strict=True)] for t in rarity}


def _best_template(notice: Column) -> Column:
    """Licence and cosine of the template closest to a notice, as a struct ordered by cosine."""
    names, rarity, vectors = template_vectors()
    unseen = 1 + math.log(len(names))
    kind = "map<string,array<double>>"
    # per term: its rarity, then its weight in each template
    table = F.from_json(F.lit(json.dumps({t: [rarity[t], *v] for t, v in vectors.items()})), kind)
    terms = F.array_distinct(F.regexp_extract_all(F.lower(notice), F.lit(_TERM), F.lit(0)))
    nothing = F.array(F.lit(unseen), *[F.lit(0.0)] * len(names))
    start = F.transform(F.concat(nothing), lambda _: F.lit(0.0))

    def add(acc, term):
        row = F.coalesce(F.element_at(table, term), nothing)
        # the first place gathers the squared length of the notice, the others the products
        return F.zip_with(acc, row, lambda a, x: a + F.get(row, F.lit(0)) * x)

    def finish(sums):
        length = F.sqrt(F.get(sums, F.lit(0)))
        products = F.slice(sums, 2, len(names))
        return F.array_max(F.zip_with(products, F.array(*map(F.lit, names)), lambda s, n: F.struct((s / length).alias("cosine"), n.alias("license"))))

    return F.when(F.size(terms) > 0, F.aggregate(terms, start, add, finish))


def with_notices(files: DataFrame) -> DataFrame:
    """``files`` with ``notice``: the best (cosine, license) among its notices, or null.

    Every line with a hint counts, wherever it stands, alone and with the line after it, as versions
    often stand there. A licence file is what its title says, if that names a licence; only without
    one do its other lines count, since licences also speak of each other.
    """
    hinted = lambda text: F.exists(F.array(*map(F.lit, HINTS)), lambda h: F.contains(F.lower(text), h))
    some = F.lit(False)
    for hint in HINTS:
        some |= F.contains(F.col("_lower"), F.lit(hint))
    is_license = F.coalesce(F.element_at(F.split("path", "/"), -1).rlike(LICENSE_FILE), F.lit(False))
    out = files.withColumn("_lower", F.lower(F.coalesce("text", F.lit(""))))
    none = F.array().cast("array<string>")
    lines = F.filter(F.split("_lower", "\n"), lambda line: F.trim(line) != "")
    pairs = F.zip_with(lines, F.slice(lines, 2, F.greatest(F.size(lines), F.lit(1))), lambda a, b: F.when(hinted(a), F.array(a, F.concat_ws(" ", a, b))).otherwise(none))
    out = out.withColumn("_notices", F.when(some, F.flatten(pairs)).otherwise(none))
    title = F.slice(lines, 1, TITLE_LINES)
    starts = F.transform(F.sequence(F.lit(1), F.lit(TITLE_LINES)), lambda n: F.array_join(F.slice(title, F.lit(1), n), " "))
    out = out.withColumn("_title", F.when(is_license, F.array_max(F.transform(starts, _best_template))))
    best = F.array_max(F.transform("_notices", _best_template))
    out = out.withColumn("notice", F.when(F.col("_title.cosine") >= MIN_TITLE_COSINE, F.col("_title")).otherwise(best))
    return out.select(*files.columns, F.when(F.col("notice.cosine") >= MIN_COSINE, F.col("notice")).alias("notice"), is_license.alias("is_license"))


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def folder_licenses(files: DataFrame) -> DataFrame:
    """Per folder that holds files: the licence file that governs it, if any.

    ``files`` comes from ``with_notices``. Each folder is joined with all folders above it
    that hold a licence file, and the nearest is kept. Folders number far fewer than files,
    and a path has few folders above it, so the join stays small.
    """
    licensed = files.filter("is_license and notice is not null").groupBy(_folder(F.col("path")).alias("above"))
    licensed = licensed.agg(F.max(F.struct("notice.cosine", "notice.license", "path")).alias("best"))
    folders = files.filter("path is not null").select(_folder(F.col("path")).alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    steps = folders.select("folder", F.explode(F.array_distinct(above)).alias("above"))
    nearest = F.max_by(F.struct("best.license", "best.path"), F.length("above"))
    return steps.join(broadcast_if_small(licensed), "above").groupBy("folder").agg(nearest.alias("inherited"))


def licensed_files(files: DataFrame) -> DataFrame:
    """``files`` (``path``, ``text`` and any others) with the licence of each.

    Adds ``license`` (null if none is found), ``cosine`` of the file's own notice,
    ``origin`` (``notice``, ``folder`` or ``none``) and ``license_path``, the file that
    states the licence. Null paths inherit nothing; null and empty texts have no notice.
    """
    marked = materialized(with_notices(files).drop("text"), "license-notices")
    folders = broadcast_if_small(folder_licenses(marked)).withColumnRenamed("folder", "_folder")
    out = marked.join(folders, _folder(F.col("path")) == F.col("_folder"), "left")
    own, inherited = F.col("notice").isNotNull(), F.col("inherited").isNotNull()
    return out.select(
        *(c for c in files.columns if c != "text"),
        F.coalesce("notice.license", "inherited.license").alias("license"),
        F.round("notice.cosine", 4).alias("cosine"),
        F.when(own, "notice").when(inherited, "folder").otherwise("none").alias("origin"),
        F.when(own, F.col("path")).otherwise(F.col("inherited.path")).alias("license_path"),
    )
