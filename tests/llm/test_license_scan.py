"""Licences of whole licence files and of notices, each with its version."""

import pytest

from cartwheel.llm import license_scan

#: First lines of licence files as they are usually distributed, and what follows in them.
FILES = {
    "GPL-1.0": "                    GNU GENERAL PUBLIC LICENSE\n                     Version 1, February 1989\n\n Copyright (C) 1989 Free Software Foundation, Inc.",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\n Copyright (C) 1989, 1991 Free Software Foundation, Inc.\nuse the GNU Lesser General Public License instead of this License.",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\nUse with the GNU Affero General Public License.\nunder version 3 of the GNU Affero General Public License",
    "LGPL-2.0": "GNU LIBRARY GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\nthe ordinary GNU General Public License, version 2",
    "LGPL-2.1": "  GNU LESSER GENERAL PUBLIC LICENSE\n  Version 2.1, February 1999\n\nthe successor of the GNU Library Public License, version 2",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\nthe terms and conditions of version 3 of the GNU General Public License",
    "MPL-1.1": "  MOZILLA PUBLIC LICENSE\n    Version 1.1\n\n   ---------------\n1. Definitions.",
    "MPL-2.0": "Mozilla Public License Version 2.0\n==================================\n\n1. Definitions\nthe GNU Affero General Public License, Version 3.0",
    "CC0-1.0": "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n    CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM",
    "Apache-2.0": "\n      Apache License\n    Version 2.0, January 2004\n http://www.apache.org/licenses/\n",
    "MIT": "MIT License\n\nCopyright (c) 2020 Somebody\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files",
    "BSD-3-Clause": "Copyright (c) Somebody.\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:",
}
NOTICES = {
    "GPL-2.0": "# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation; either version 2 of the License, or\n# (at your option) any later version.",
    "GPL-3.0": "# This work is licensed under the GNU General Public License, version 3",
    "LGPL-2.1": "// under the terms of the GNU Lesser General Public\n// License as published by the Free Software Foundation; either version 2.1 of the License",
    "MPL-1.1": "/* The contents of this file are subject to the Mozilla Public License Version\n * 1.1 (the License) */",
}


def test_versions_are_told_apart(spark):
    rows = [(f"{name}/LICENSE", text) for name, text in FILES.items()] + [(f"{name}/code.c", f"{text}\nint x;") for name, text in NOTICES.items()]
    rows += [("none/LICENSE", ""), ("none/a.c", "\n\n"), ("none/b.c", None)]
    out = license_scan.licensed_files(spark.createDataFrame(rows, "path string, text string")).collect()
    got = {r.path: r.license for r in out}
    assert got == {path: None if path.startswith("none") else path.split("/")[0] for path, _ in rows}


@pytest.mark.parametrize("folder", ["/usr/share/common-licenses"])
def test_installed_licences(spark, folder):
    """Whole licence texts, on systems that install them."""
    names = {"GPL-1": "GPL-1.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2": "LGPL-2.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0",
             "MPL-1.1": "MPL-1.1", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0", "Apache-2.0": "Apache-2.0", "GFDL-1.3": "GFDL-1.3", "BSD": "BSD-3-Clause"}
    rows = []
    for name, want in names.items():
        try:
            with open(f"{folder}/{name}", encoding="utf-8") as f:
                rows.append((f"{want}/COPYING", f.read()))
        except FileNotFoundError:
            continue
    if not rows:
        pytest.skip("no licence texts installed")
    out = license_scan.licensed_files(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r.path: r.license for r in out} == {path: path.split("/")[0] for path, _ in rows}
