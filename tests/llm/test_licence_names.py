"""Licences whose notices differ in a word or two, and pages hidden behind other spellings of their address."""

import pytest

from delayflow.llm import licences, urls

STATED = {
    "Released under the Zlib License.": "Zlib",
    "Released under the GPL License.": licences.UNKNOWN,
    "Released under the Sunny Meadow License, version 7.": licences.UNKNOWN,
    "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0",
    "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
    "Licensed under CC BY 3.0.": "CC-BY-3.0",
    "Licensed under CC BY 2.0.": licences.UNKNOWN,
    "See https://creativecommons.org/licenses/by-nc/4.0/ for terms.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
    "Public License as published by the Free Software Foundation, either version 3 of the License.": "AGPL-3.0",
    "Licensed under the Apache License, Version 1.1.": licences.UNKNOWN,
    "Licensed under the Apache Licence, v. 2.0.": "Apache-2.0",
    "Licensed under the BSD License.": "LicenseRef-BSD",
    licences.NOTICES["BSD-4-Clause"][1]: "BSD-4-Clause",
    licences.NOTICES["ISC"][1]: "ISC",
    "İ released under the MIT License": "MIT",
    "The prisoners were released under the cover of night.": None,
    "They reserved all rights to the hall.": None,
}


def test_every_notice_gets_its_own_licence(spark):
    rows = spark.createDataFrame([(i, f"Some words. {text} More words.") for i, text in enumerate(STATED)], "doc_id long, text string")
    found = {row.doc_id: row.licences for row in licences.scan_licences(rows, "doc_id", "text").collect()}
    assert dict(zip(STATED, (found[i] for i in range(len(STATED))))) == {t: [name] if name else [] for t, name in STATED.items()}


def test_every_template_finds_itself(spark):
    forms = [(name, form.replace("{", "").replace("}", "")) for name, known in licences.NOTICES.items() for form in known]
    found = licences.scan_licences(spark.createDataFrame(forms, "doc_id string, text string"), "doc_id", "text").collect()
    assert [row for row in found if row.licences != [row.doc_id]] == []


@pytest.mark.parametrize("place, expected", [
    ("x.net/a/%6Cogin", "x.net/a/login"), ("x.net/LOGIN", "x.net/login"), ("x.net/a/../login/./b", "x.net/login/b"),
    ("x.net/../../a/..", "x.net/"), ("x.net/%zz%", "x.net/%zz%"), ("", ""), ("x.net", "x.net")])
def test_plain_addresses(place, expected):
    assert urls.plain(place) == expected


def test_hidden_pages_are_blocked(spark):
    paths = {"/%6Cogin": "block", "/LOGIN": "block", "/a/../login": "block", "/login/../a": "allow", "/de/%2e%2e/cart/x": "block"}
    pages = spark.createDataFrame([(f"http://x.net{p}",) for p in paths], "url string")
    found = urls.filter_urls(pages, "url", urls.SITE_RULES, urls.PAGE_RULES).collect()
    assert {row.path: row.verdict for row in found} == paths and {row.rule for row in found} == {None}
    none = urls.filter_urls(pages, "url", {}, []).collect()
    assert {row.verdict for row in none} == {"allow"}
