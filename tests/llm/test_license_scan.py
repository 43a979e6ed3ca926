from fleetlens.llm import license_scan as m


def test_notices_and_inheritance(spark):
    mit = dict((k, v) for k, v in m.TEMPLATES[2:3])["MIT"]
    files = [
        ("a/LICENSE", "Some project\n" + mit), ("a/x.py", "nothing here"), ("a/b/c/y.py", None), ("a/b/z.py", "# " + m.TEMPLATES[0][1] + "\ncode"),
        ("a/b/d/COPYING.txt", m.TEMPLATES[5][1].replace("you can", "\nyou can")), ("a/b/d/e/f.c", "int x;"), ("ab/x.py", "the license of this"),
        ("top.py", ""), (None, mit), (None, None), ("a/x.py", "nothing here"), ("//a//b/g.py", "word " * 20_000 + "\nunder the License")]
    table = spark.createDataFrame([(*f, "x", "x") for f in files], "path string, text string, row string, license string")
    got = [(r.row.path, r.license, r.licensed_by) for r in m.scanned(table).collect()]
    want = [("a/LICENSE", "MIT", "a/LICENSE"), ("a/x.py", "MIT", "a/LICENSE"), ("a/x.py", "MIT", "a/LICENSE"), ("a/b/c/y.py", "MIT", "a/LICENSE"),
            ("a/b/z.py", "Apache-2.0", "a/b/z.py"), ("a/b/d/COPYING.txt", "GPL-3.0", "a/b/d/COPYING.txt"), ("a/b/d/e/f.c", "GPL-3.0", "a/b/d/COPYING.txt"),
            ("ab/x.py", None, None), ("top.py", None, None), (None, "MIT", None), (None, None, None), ("//a//b/g.py", "MIT", "a/LICENSE")]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert m.scanned(table.limit(0)).count() == 0


def test_versions_and_variants_are_told_apart(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by "
           "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    texts = {
        "GPL-2.0": gnu.format("General Public License", "2"), "LGPL-2.1": gnu.format("Lesser General Public License", "2.1"),
        "AGPL-3.0": gnu.format("Affero General Public License", "3"), "GPL-3.0": gnu.format("General Public License", "3"),
        "BSD-2-Clause": "Copyright 2020 Someone\n" + m.BSD_TWO + m.BSD_END,
        "BSD-3-Clause": "Copyright 2020 Someone\n" + m.BSD_TWO + m.BSD_NAMES + m.BSD_END,
        "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.", "ISC": m.ISC + ", provided that the above copyright notice and this permission notice appear in all copies.",
        "LGPL-3.0": "\n   GNU LESSER GENERAL PUBLIC LICENSE\n     Version 3, 29 June 2007\n\n" + "other words of a long text " * 50,
        None: m.BSD_START}
    rows = [(str(license), text) for license, text in texts.items()]
    got = {r.row.path: r.license for r in m.scanned(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {str(license): license for license in texts}
