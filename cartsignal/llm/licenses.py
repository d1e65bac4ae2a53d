"""Licence notices in texts, with DataFrame functions only.

A text is read as overlapping windows of five words, each a hash. Of every known notice the windows with the smallest
hashes are its bands. A text that shares any band with a notice is a candidate for it: with the default of eight bands,
a text that holds four fifths of a notice is missed with a probability below three in a million, and one that holds
the whole notice never. For candidates the exact share of the notice's windows in the text is taken.

Windows are no wider than five words since many notices are one short line; in a wider window the words around such a
line would decide its minimum.

A licence has several notices: the sentences that name it, the header its authors ask for, and its full text. Notices
of two licences can differ in a version number only. So where most of a notice is in another licence's too, a text must
also have the windows in which the two differ.

Defined cases: letters' case and punctuation do not matter; null, blank and short texts hold no notice; repeated rows
are reported as often as they occur; columns other than the id and the text are not carried on.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in a window.
SIZE = 5

_GNU = (
    "{0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by the "
    "Free Software Foundation, {2}. {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
    "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details."
)


def _spdx(identifier: str) -> str:
    """The line that names a licence in source files; identifiers of one word, such as MIT, are too short for a window."""
    return f"SPDX-License-Identifier: {identifier}"


def _gnu(short: str, name: str, version: str) -> list[str]:
    """Notices of a GNU licence: its header for one version or any later one, and sentences that name it."""
    any_later = f"either version {version} of the License, or (at your option) any later version"
    return [
        _GNU.format("This program", name, any_later),
        f"under the terms of the GNU {name} as published by the Free Software Foundation, {any_later}",
        f"under the terms of the GNU {name} as published by the Free Software Foundation; version {version} of the License",
        f"under the terms of the GNU {name} version {version} as published by the Free Software Foundation",
        f"licensed under the GNU {name}, version {version}",
        f"licensed under the GNU {name} v{version}",
        _spdx(f"{short}-{version if '.' in version else version + '.0'}"),
    ]


def _named(*names: str) -> list[str]:
    """Sentences that name a licence."""
    verbs = ("licensed", "released", "distributed", "available", "provided", "published", "is")
    return [f"{verb} under the {name}" for name in names for verb in verbs] + [f"under the terms of the {x}" for x in names]


#: Usual notices, by the short name of their licence: one, or several wordings.
NOTICES: dict[str, str | list[str]] = {
    "AGPL-3.0": _gnu("AGPL", "Affero General Public License", "3"),
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        *_named("Apache License 2.0", "Apache 2.0 license"),
        _spdx("Apache-2.0"),
    ],
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met",
    "BSD-2-Clause": [*_named("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"), _spdx("BSD-2-Clause")],
    "BSD-3-Clause": [*_named("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"), _spdx("BSD-3-Clause")],
    "BSL-1.0": [*_named("Boost Software License"), _spdx("BSL-1.0")],
    "CC0-1.0": [
        "has waived all copyright and related or neighboring rights to",
        *_named("CC0 1.0 Universal", "Creative Commons Zero"),
        _spdx("CC0-1.0"),
    ],
    "CC-BY-4.0": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Licensed under CC BY 4.0",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "GPL": "under the terms of the GNU General Public License as published by",
    "GPL-2.0": _gnu("GPL", "General Public License", "2"),
    "GPL-3.0": _gnu("GPL", "General Public License", "3"),
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
        *_named("ISC License"),
    ],
    "LGPL-2.1": [*_gnu("LGPL", "Lesser General Public License", "2.1")],
    "LGPL-3.0": _gnu("LGPL", "Lesser General Public License", "3"),
    "MIT": [*_named("MIT License"), "The MIT License (MIT) Copyright (c)"],
    "MIT text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files, to deal in the Software without restriction",
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        *_named("Mozilla Public License 2.0", "Mozilla Public License, version 2.0"),
        _spdx("MPL-2.0"),
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form "
        "or as a compiled binary, for any purpose, commercial or non-commercial, and by any means",
    ],
}


def full_texts() -> dict[str, str]:
    """The licence texts that come with the library, by short name."""
    found = resources.files("cartsignal.llm").joinpath("license_texts").iterdir()
    return {x.name.removesuffix(".txt"): x.read_text("utf-8") for x in found if x.name.endswith(".txt")}


def usual_notices() -> dict[str, list[str]]:
    """``NOTICES`` and the full texts."""
    found = {k: [x] if isinstance(x, str) else [*x] for k, x in NOTICES.items()}
    for name, text in full_texts().items():
        found.setdefault(name, []).append(text)
    return found


def windows(text: Column) -> Column:
    """The hashes of all windows of a text."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda x: x != "")
    # an array of one element names the words, so they are split once and not for each window
    spell = lambda own: F.transform(
        F.when(F.size(own) >= SIZE, F.sequence(F.lit(1), F.size(own) - (SIZE - 1))).otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(F.slice(own, i, SIZE)),
    )
    return F.transform(F.array(words), spell)[0]


def find_notices(
    docs: DataFrame,
    notices: dict[str, str | list[str]] | None = None,
    share: float = 0.8,
    bands: int = 8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``doc_id``, ``license`` and ``contained`` (share of the notice) for each licence with a notice in a text.

    Of several wordings, that with the largest share counts.
    """
    notices = usual_notices() if notices is None else notices
    rows = [(k, x) for k, own in notices.items() for x in ([own] if isinstance(own, str) else own)]
    rows = docs.sparkSession.createDataFrame(rows, "license string, text string")
    rows = rows.select("license", windows(F.col("text")).alias("own")).collect()
    known = [(x["license"], set(x["own"])) for x in rows if x["own"]]
    # one literal, however long the notice
    longs = lambda values: F.split(F.lit(",".join(map(str, sorted(values)))), ",").cast("array<long>")
    minima = longs({x for _, own in known for x in sorted(own)[:bands]})

    def contained(own: Column, name: str, notice: set[int]) -> Column:
        part = lambda values: F.size(F.array_intersect(own, longs(values))) / len(values)
        alike = [notice - x for k, x in known if k != name and len(notice & x) >= share * len(notice)]
        # the notice's own bands say whether it is worth comparing
        found = F.when(F.arrays_overlap(own, longs(sorted(notice)[:bands])), part(notice))
        for differs in {frozenset(x) for x in alike if x}:
            found = F.when(part(differs) >= share, found)
        return found

    def matches(own: Column) -> Column:
        found = [
            F.struct(F.lit(k).alias("license"), F.array_max(F.array(*[contained(own, k, x) for n, x in known if n == k])).alias("contained"))
            for k in dict.fromkeys(k for k, _ in known)
        ]
        return F.when(F.arrays_overlap(own, minima), F.filter(F.array(*found), lambda x: x["contained"] >= share))

    found = F.transform(F.array(windows(F.coalesce(F.col(text), F.lit("")))), matches)[0]
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(found).alias("found")).select("doc_id", "found.*")
