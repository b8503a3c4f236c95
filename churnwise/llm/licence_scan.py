"""Find known licences by the digest of their canonical text.

Whole texts are compared: a document's text and each of its lines. Before
hashing, both sides lose what differs between copies of one licence: case,
punctuation, white space, copyright lines with their names and years, and
spellings that mean the same.

The built-in table has no whole text of AGPL-3.0, CC-BY-4.0 or CC-BY-NC-4.0, and
no GPL header that is wrapped over lines, as GPL and LGPL share such lines.
Further texts can be given to ``scan_licences``.
"""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Notices by which files state their licence, by licence identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may'),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not'),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("Apache-2.0", "The ASF licenses this file to You under the Apache License, Version 2.0"),
    ("Apache-2.0", 'to you under the Apache License, Version 2.0 (the'),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public"),
]
NOTICES += [(name, f"SPDX-License-Identifier: {name}") for name in (
    "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0", "CC-BY-SA-4.0",
    "CC0-1.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "ISC", "LGPL-2.1-only",
    "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "MIT", "MPL-2.0", "Unlicense", "Zlib",
    "Apache-2.0 OR MIT", "MIT OR Apache-2.0",
)]
# Older identifiers without "only"; with a plus sign they read like the newer "or later".
NOTICES += [(f"{name}-only", f"SPDX-License-Identifier: {name}") for name in ("AGPL-3.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0")]

# Whole short licences under their titles, by licence identifier; copyright lines are left out.
TEXTS = [
    ("MIT", """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""),
    ("BSD-2-Clause", """BSD 2-Clause License

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""),
    ("BSD-3-Clause", """BSD 3-Clause License

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""),
]

# Digests of the canonical forms of whole long licences, as their common copies have them.
DIGESTS = [
    ("Apache-2.0", "0a21481155f9ac9f9dfc2d4f89ee7c4e5652809ce880ea4baf276bdf55612816"),
    ("Apache-2.0", "13c540d58c5931d5f52b7727bc7d62a0fed56258626dab58570b65720c20cfd1"),
    ("Apache-2.0", "3586b35a8d59981e4c827c938463c0c4873d2a05d2c568c8d357ac125a4716f3"),
    ("Apache-2.0", "439f44eb8a40683b6ee17dc6b3f61b1cf48c708eab37ded6a6f7d86c1a49f993"),
    ("Apache-2.0", "548a8fa0e316cd796a8faf1ecd18b0d1ea567c5214382b6df18975fda2c6f63a"),
    ("BSL-1.0", "d795d41467991af7df81aaf30899b767c1841ab1359779f1cda92345e655991f"),
    ("CC-BY-SA-4.0", "ca516a202fdf8f75311de26e1c1def01e7248066582ac917425a95f2bb029a81"),
    ("CC0-1.0", "976b0f9cb0d01a3b180e3acf46433f38d5c43a3bd163e4ddacaf7db20de9d627"),
    ("GFDL-1.2-only", "eceb37190ddf7c69947205ac9f43da604576718379f5760e61801677a0f2a8c6"),
    ("GFDL-1.3-only", "5b6e31b1462cb84df410cc30afbdc83f0eb472515a7d46d48f54bacbc2673276"),
    ("GPL-1.0-only", "d3898f3346d360cd2f8b9debfb24b56ff2edbd352d8be0e73485e4205fca1304"),
    ("GPL-2.0-only", "0f42c213c296c3df7289ba7a4fbb492683ff7cd302880abed94d739837307bd8"),
    ("GPL-2.0-only", "1abe0cf09b89dec6d8cb44c5108cd64ca7a4e203f1f288ea3ffaeac8f97f02d3"),
    ("GPL-2.0-only", "69ec9f47bb84ed2dc5d9232a9cfeeff99ca55da6abff9f472cd26330a40e269c"),
    ("GPL-2.0-only", "b2e075c93bfce7c5c90ea7e20605f3fe07e28e36bd5892842939e3b3f581b9ca"),
    ("GPL-3.0-only", "1829889493cb302d8c7522e786864b8a4bfc139c03a56df4537dbc0719f1ab77"),
    ("GPL-3.0-only", "a4d7dda931cd3b615fb851c20a6c1cfd2ae27240808c3971f081658a5e527c56"),
    ("GPL-3.0-only", "abc48bfa5ade7484e87d60f252f5001c8966e78e92f43cf976289d0ad0f02de0"),
    ("LGPL-2.0-only", "240773aaebd2f1ec6f7aee800f582e152950a933843535a657d7cd7a633a6680"),
    ("LGPL-2.0-only", "541ba4b321d05bbf7ea59c47f0643b68aab548c3db8c3b48e930d1477ccc89c1"),
    ("LGPL-2.1-only", "4ecd0edc00e3e336713e11786a799a7007cc4121b035beed31905c88548bfb67"),
    ("LGPL-2.1-only", "a67cee32731b7599d181de2396b363a2de8208d0bbec1642e9967e6563de6061"),
    ("LGPL-3.0-only", "13114388ebb8b7f730c8505680920fcd0508556d1fc169f892852665197e5374"),
    ("MPL-1.1", "ae08c9a00cdaca9d8dfd61f658dd5780df2bddf2142822430a714cf533624cbd"),
    ("MPL-2.0", "e915df447b711577efedc5f0e4ee0b71403934888680a3fbfb9f83deb9b02f5f"),
    ("Unlicense", "7a4d92cdb11d254973a073803be1148a5402f1b2ca67808cdb3ef78b596102cd"),
    ("Zlib", "1b8c5cd52eceb19ab0bc3cb40be110b1c0e7fa2671a3fe5866e59dd1502e69c7"),
    ("Zlib", "99618428d879198d4ae824db7ad07a9d0f9214f15429de52839cbe667713f21a"),
]

# Spellings that mean the same, applied in this order to lower-case text.
SPELLINGS = [
    (r"https?://", "http "), ("licence", "license"), (r"sub-?\s*license", "sublicense"), (r"merchantibility", "merchantability"),
    (r"non-?\s*infringement", "noninfringement"), (r"\bversion\s+", "v"), ("&", " and "), (r"(gpl-\d\.\d)\+", "$1-or-later"),
    (r"(?s)neither\s+the\s+names?\s+of\s.{1,99}?\snor\s+the\s+names", "neither the name of the copyright holder nor the names"),
]


def canonical(text: Column) -> Column:
    """Lower case, one spelling, no copyright lines, words joined by single spaces."""
    out = F.regexp_replace(F.lower(text), r"(?m)^\W*(copyright\b|\(c\)|©)[^\n]*(\d{4}|\(c\)|©)[^\n]*$", "")
    for spelling, common in SPELLINGS:
        out = F.regexp_replace(out, spelling, common)
    return F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))


def common_copies(licence: str, text: str) -> list[tuple[str, str]]:
    """A short licence with and without its title, reserved rights, numbers of its conditions, and with owners for holders."""
    title, body = text.split("\n\n", 1)
    titles = ["", title, f"The {title}", f"{title} ({licence})", f"The {title} ({licence})"]
    bodies = [body, re.sub(r"(?m)^\d\. ", "", body)]
    bodies += [b.replace("COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR") for b in bodies]
    return [(licence, "\n\n".join(parts)) for parts in product(titles, ["", "All rights reserved."], dict.fromkeys(bodies))]


def known_licences(docs: DataFrame, licences: list[tuple[str, str]] | None = None) -> DataFrame:
    """``digest, licence`` of the given ``(identifier, text)`` pairs, by default of all built-in licences and notices."""
    spark, built_in = docs.sparkSession, licences is None
    texts = [copy for short in TEXTS for copy in common_copies(*short)] + NOTICES if built_in else licences
    known = spark.createDataFrame(texts, "licence string, text string")
    known = known.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "licence")
    if built_in:
        known = known.union(spark.createDataFrame(DIGESTS, "licence string, digest string").select("digest", "licence"))
    return known.distinct()


def scan_licences(
    docs: DataFrame, licences: list[tuple[str, str]] | None = None, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row for each finding: id, ``line`` (from 1; 0 for the whole text), ``licence``.

    A text of one line that is a licence is found as a whole and as line 1.
    NULL and empty texts have no findings, and an empty table has none. Repeated
    rows have their findings repeated. Other columns of ``docs`` are not read.
    """
    body = F.col(text)
    parts = F.concat(F.array(body), F.split(body, "\n"))
    units = docs.where(body.isNotNull()).select(F.col(doc_id), F.posexplode(parts).alias("line", "unit"))
    # a digest that can't be NULL needs no check before the join, which would compute it twice
    digest = F.coalesce(F.sha2(canonical(F.col("unit")), 256), F.lit(""))
    digests = units.select(doc_id, "line", digest.alias("digest"))
    return digests.join(known_licences(docs, licences), "digest").select(doc_id, "line", "licence")
