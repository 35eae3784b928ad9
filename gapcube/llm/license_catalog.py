"""Templates for common licenses and their standard notices, with labels based on SPDX identifiers.

Labels do not distinguish "only" from "or later". An unversioned label means that the notice specifies no version.
"""

from collections.abc import Iterator

from gapcube.llm.license_templates import TemplateKind, Template

# Phrases that indicate a license family wherever they appear.
MENTIONS = (
    Template("cc-by", "[CC BY]", 0, TemplateKind.MENTION),
    Template("gpl", "[General Public License]", 0, TemplateKind.MENTION),
    Template("reserved", "[All rights reserved]", 0, TemplateKind.MENTION),
)

# A tag is reported once per license identifier in the SPDX expression that follows it.
SPDX_TAG = Template("spdx", "[SPDX-License-Identifier]", 0, TemplateKind.TAG)

# Full license texts need more slack because copyright holder names shift the positions of all later words.
_TEXT_SLACK = 16

# GNU licenses: (family, name) -> version -> (release date, word count), or None if there is no full-text template.
_GNU = {
    ("gpl", "General Public"): {
        "1": ("February 1989", 2100),
        "2": ("June 1991", 3000),
        "3": ("29 June 2007", 5700),
    },
    ("lgpl", "Library General Public"): {"2": ("June 1991", 4200)},
    ("lgpl", "Lesser General Public"): {
        "2": None,
        "2.1": ("February 1999", 4400),
        "3": ("29 June 2007", 1250),
    },
    ("agpl", "Affero General Public"): {"3": ("19 November 2007", 5600)},
    ("gfdl", "Free Documentation"): {
        "1.1": None,
        "1.2": ("November 2002", 3300),
        "1.3": ("3 November 2008", 3750),
    },
}
_GNU_ENDINGS = {
    "gpl-1.0": "That's all there is to it",
    "gpl-2.0": "General Public License instead of this License",
    "gpl-3.0": "General Public License instead of this License",
    "lgpl-2.0": "That's all there is to it",
    "lgpl-2.1": "That's all there is to it",
    "lgpl-3.0": "to choose that version for the Library",
    "agpl-3.0": "how to apply and follow the GNU AGPL",
    "gfdl-1.2": "to permit their use in free software",
    "gfdl-1.3": "to permit their use in free software",
}

# Creative Commons licenses as (short name, long name) pairs, followed by their versions.
_CREATIVE_COMMONS = [
    ("by", "Attribution"),
    ("by-sa", "Attribution-ShareAlike"),
    ("by-sa", "Attribution-Share Alike"),
    ("by-nd", "Attribution-NoDerivatives"),
    ("by-nd", "Attribution-NoDerivs"),
    ("by-nc", "Attribution-NonCommercial"),
    ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
    ("by-nc-nd", "Attribution-NonCommercial-NoDerivs"),
]
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Clauses used to assemble the short permissive licenses.
_MIT_GRANT = """[Permission is hereby granted, free of charge, to any person obtaining] a copy of this software and
    associated documentation files"""
_MIT_RIGHTS = """(the "Software"), to deal in the Software without restriction, including without limitation the rights
    to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
    persons to whom the Software is furnished"""
_MIT_CONDITION = """[to do so, subject to the following conditions]: The above copyright notice and this permission
    notice shall be included in all copies or substantial portions of the Software."""
_MIT_DISCLAIMER = """WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
    MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
    HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
    ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_BSD_GRANT = """[Redistribution and use in source and binary forms], with or without modification, are permitted
    provided that the following conditions are met:"""
_BSD_NOTICES = """[Redistributions of source code must retain] the above copyright notice, this list of conditions and
    the following disclaimer. [Redistributions in binary form must reproduce] the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""
_BSD_ADVERTISING = """[All advertising materials mentioning features] or use of this software must display the following
    acknowledgement: This product includes software developed by the copyright holder."""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to [endorse
    or promote products] derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """[THIS SOFTWARE IS PROVIDED] BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
    PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
    INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
    SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
    ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_ISC_GRANT = """[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee]
    is"""
_ISC_DISCLAIMER = """AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
    WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT,
    OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION
    OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
    THIS SOFTWARE."""
_SHORT_TEXTS = {
    "mit": [
        _MIT_GRANT,
        _MIT_RIGHTS,
        _MIT_CONDITION,
        'THE SOFTWARE IS PROVIDED "AS IS",',
        _MIT_DISCLAIMER,
    ],
    "mit-0": [
        _MIT_GRANT,
        _MIT_RIGHTS,
        '[to do so. THE SOFTWARE IS PROVIDED] "AS IS",',
        _MIT_DISCLAIMER,
    ],
    "bsd-2-clause": [_BSD_GRANT, _BSD_NOTICES, _BSD_DISCLAIMER],
    "bsd-3-clause": [_BSD_GRANT, _BSD_NOTICES, _BSD_ENDORSEMENT, _BSD_DISCLAIMER],
    "bsd-4-clause": [
        _BSD_GRANT,
        _BSD_NOTICES,
        _BSD_ADVERTISING,
        _BSD_ENDORSEMENT,
        _BSD_DISCLAIMER,
    ],
    "isc": [
        _ISC_GRANT,
        "[hereby granted, provided that] the above copyright notice and this permission notice appear in all copies.",
        'THE SOFTWARE IS PROVIDED "AS IS"',
        _ISC_DISCLAIMER,
    ],
    "0bsd": [
        _ISC_GRANT,
        '[hereby granted. THE SOFTWARE IS PROVIDED] "AS IS"',
        _ISC_DISCLAIMER,
    ],
    "zlib": [
        """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
        held liable for any damages arising from the use of this software. [Permission is granted to anyone to use this
        software for any purpose], including commercial applications, and to [alter it and redistribute it freely],
        subject to the following restrictions: The origin of this software [must not be misrepresented]; you must not
        claim that you wrote the original software. If you use this software in a product, an acknowledgment in the
        product documentation would be appreciated but is not required. Altered source versions must be plainly marked
        as such, and must not be misrepresented as being the original software. This notice may not be removed or
        altered from any source distribution."""
    ],
}

# URLs of license texts, which are often the only license information on a web page.
_LICENSE_URLS = {
    "apache.org/licenses/LICENSE-2.0": "apache-2.0",
    "boost.org/LICENSE_1_0": "bsl-1.0",
    "creativecommons.org/publicdomain/zero/1.0": "cc0-1.0",
    "eclipse.org/legal/epl-v10": "epl-1.0",
    "eclipse.org/legal/epl-2.0": "epl-2.0",
    "mozilla.org/MPL/2.0": "mpl-2.0",
    "opensource.org/licenses/BSD-2-Clause": "bsd-2-clause",
    "opensource.org/licenses/BSD-3-Clause": "bsd-3-clause",
    "opensource.org/licenses/ISC": "isc",
    "opensource.org/licenses/MIT": "mit",
    "opensource.org/licenses/MIT-0": "mit-0",
}

_OTHER_NOTICES = (
    Template("0bsd", "under the [Zero-Clause BSD] License"),
    Template("afl-3.0", "Licensed under the [Academic Free License] version [3.0]"),
    Template("apache-1.1", "The [Apache Software License], Version [1.1]"),
    Template("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    Template("apache-2.0", "under the [Apache 2.0 License]"),
    Template(
        "apache-2.0",
        "[Apache License Version 2.0, January 2004]",
        ending="limitations under the License",
        reach=1750,
    ),
    Template(
        "artistic-1.0",
        "[The intent of this document is to state the conditions under which a Package may be copied], such that the "
        "Copyright Holder maintains some semblance of [artistic control]",
    ),
    Template("artistic-2.0", "under the [Artistic License] [2.0]"),
    Template("bsd", _BSD_GRANT),
    Template("bsd", "under the [BSD License]"),
    Template("bsd", "is governed by a [BSD-style license]"),
    Template("bsd-2-clause", "under the [BSD 2-Clause] License"),
    Template("bsd-2-clause", "under the [2-Clause BSD] License"),
    Template("bsd-3-clause", "under the [BSD 3-Clause] License"),
    Template("bsd-3-clause", "under the [3-Clause BSD] License"),
    Template(
        "bsl-1.0", "Distributed under the [Boost Software License], Version [1.0]"
    ),
    Template(
        "bsl-1.0",
        "[Permission is hereby granted, free of charge, to any person or organization] obtaining a copy of the "
        "software and [accompanying documentation covered by this license]",
    ),
    Template("cc0-1.0", "[CC0 1.0] Universal"),
    Template(
        "cddl",
        "subject to the terms of the [Common Development and Distribution License]",
    ),
    Template(
        "cddl-1.0", "[Common Development and Distribution License] (CDDL) [Version 1.0]"
    ),
    Template(
        "cddl-1.1", "[Common Development and Distribution License] (CDDL) [Version 1.1]"
    ),
    Template("elastic-2.0", "under the [Elastic License] [2.0]"),
    Template("epl", "under the terms of [the Eclipse Public License]"),
    Template("epl-1.0", "under the terms of the [Eclipse Public License] [v1.0]"),
    Template(
        "epl-1.0",
        "[Eclipse Public License] - v [1.0]",
        ending="in any resulting litigation",
        reach=1900,
    ),
    Template("epl-2.0", "under the terms of the [Eclipse Public License] [v2.0]"),
    Template(
        "epl-2.0",
        "[Eclipse Public License] - v [2.0]",
        ending="notices of copyright ownership",
        reach=2400,
    ),
    Template("eupl-1.2", "Licensed under the [EUPL], Version [1.2]"),
    Template("isc", f"{_ISC_GRANT} hereby granted"),
    Template("isc", "under the [ISC License]"),
    Template("mit", "under the [MIT License]"),
    Template("mit", "is [MIT licensed]"),
    Template("mit", _MIT_GRANT),
    Template("mpl-1.1", "subject to the [Mozilla Public License] Version [1.1]"),
    Template("mpl-2.0", "the [Mozilla Public License], v. [2.0]"),
    Template(
        "mpl-2.0",
        "[Mozilla Public License Version 2.0 1. Definitions]",
        ending="as defined by the Mozilla Public License, v. 2.0",
        reach=2700,
    ),
    Template(
        "mpl-2.0",
        '["Secondary License" means either the GNU General Public License], Version 2.0, the GNU Lesser General Public '
        "License, Version 2.1, the GNU Affero General Public License, Version 3.0, or any "
        "[later versions of those licenses]",
    ),
    Template("ms-pl", "under the [Microsoft Public License]"),
    Template("odbl-1.0", "made available under the [Open Database License]"),
    Template("ofl-1.1", "licensed under the [SIL Open Font License], Version [1.1]"),
    Template("psf-2.0", "[Python Software Foundation License] Version [2]"),
    Template("sspl-1.0", "under the terms of the [Server Side Public License]"),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)


def _gnu_notices() -> Iterator[Template]:
    for (family, name), versions in _GNU.items():
        title = f"GNU {name} License"
        yield Template(family, f"[under] the terms of the [{title}]")
        for version, release_info in versions.items():
            label = f"{family}-{float(version)}"
            publisher_clause = "as published by the Free Software Foundation; either"
            yield Template(
                label,
                f"[{title}] {publisher_clause} [version {version}] of the License",
                5,
            )
            yield Template(label, f"under the [{title}], [version {version}]")
            yield Template(label, f"under the [{title} v{version}]")
            yield Template(label, f"[under] the GNU [{family}v{version}]")
            yield Template(
                label, f"[gnu.org/licenses/{label.replace('gfdl', 'fdl')}]", 0
            )
            if release_info:
                date, n_words = release_info
                heading = f"[{title} Version {version}, {date}]"
                yield Template(
                    label, heading, ending=_GNU_ENDINGS[label], reach=n_words * 11 // 10
                )


def _creative_commons_notices() -> Iterator[Template]:
    for short_name, long_name in _CREATIVE_COMMONS:
        for version in ("", *_CREATIVE_COMMONS_VERSIONS):
            label = f"cc-{short_name}-{version}".rstrip("-")
            yield Template(label, f"under [CC {short_name} {version}]")
            yield Template(
                label,
                f"under a [Creative Commons {long_name}] {version and f'[{version}]'} License",
            )
            yield Template(
                label, f"[creativecommons.org/licenses/{short_name}/{version}]", 0
            )


NOTICES = (
    *dict.fromkeys(_gnu_notices()),
    *dict.fromkeys(_creative_commons_notices()),
    *(
        Template(label, " ".join(clauses), _TEXT_SLACK)
        for label, clauses in _SHORT_TEXTS.items()
    ),
    *(Template(label, f"[{url}]", 0) for url, label in _LICENSE_URLS.items()),
    *_OTHER_NOTICES,
)

CATALOG = (*MENTIONS, SPDX_TAG, *NOTICES)
