"""Hand-written license signatures.

Patterns run over lower-cased words joined by single spaces; punctuation is
gone, so ``GPL-3.0-or-later`` reads ``gpl 3 0 or later``.  Each rule is
``(label, keyword, pattern)``, and is tried only on texts that hold its keyword.
"""

from __future__ import annotations

#: Sentences that only occur in the text of a license.
LICENSE_TEXTS = (
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit-0", "hereby granted", "to permit persons to whom the software is furnished to do so the software is provided as is"),
    ("x11", "x consortium", "(?:name of )?the x consortium shall not be used in advertising"),
    ("bsl-1.0", "organization obtaining", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("bsd", "redistributions", "redistributions? of source code must retain the above copyright notice"),
    ("bsd", "redistributions", "redistributions? in binary form must reproduce the above copyright notice"),
    ("bsd-2-clause", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd-3-clause", "endorse or promote", "(?:neither )?the names? of [^ ]+(?: [^ ]+){0,20} may (?:not )?be used to endorse or promote products"),
    ("bsd-4-clause", "advertising materials", "all advertising materials mentioning features or use of this software must display"),
    ("isc", "with or without fee", "permission to use copy modify (?:and or |and )?distribute this software for any purpose with or without fee is hereby granted"),
    ("0bsd", "with or without fee", "distribute this software for any purpose with or without fee is hereby granted the software is provided as is"),
    ("postgresql", "written agreement", "for any purpose without fee and without a written agreement is hereby granted"),
    ("hpnd", "documentation for any purpose", "permission to use copy modify (?:and )?distribute (?:and sell )?this software and its documentation for any purpose"),
    ("zlib", "held liable", "in no event will the authors? be held liable for any damages arising from the use of this software"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("apache-2.0", "work of authorship", "work shall mean the work of authorship whether in source or object form made available under the license"),
    ("apache-2.0", "irrevocable", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable"),
    ("apache-1.1", "apache software foundation", "this product includes software developed by the apache software foundation"),
    ("gpl", "guarantee your freedom", "is intended to guarantee your freedom to share and change"),
    ("gpl-3", "free copyleft", "is a free copyleft license for software and other kinds of works"),
    ("agpl-3", "network server", "ensure cooperation with the community in the case of network server software"),
    ("lgpl", "specially designated", "applies to some specially designated software packages? typically libraries"),
    ("lgpl-3", "set of additional permissions", "incorporates the terms and conditions of version 3 of the gnu general public license supplemented by"),
    ("fdl", "functional and useful document", "make a manual textbook or other functional and useful document free"),
    ("mpl-2.0", "covered software", "each contributor hereby grants you a world wide royalty free non exclusive license"),
    ("epl-2.0", "accompanying materials", "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0"),
    ("ofl-1.1", "font software", "the font software may be modified altered or added to"),
    ("ofl-1.1", "reserved font name", "with reserved font name"),
    ("cc0", "possible under law", "to the (?:greatest )?extent possible under law"),
    ("cc0", "affirmer", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("cc-legal-code", "licensed rights", "the licensor hereby grants you a worldwide royalty free non sublicensable non exclusive irrevocable license to exercise the licensed rights"),
    ("wtfpl", "want to", "you just do what the f[^ ]+ you want to"),
    ("beer-ware", "beer", "you can buy me a beer in return"),
    ("artistic", "artistic control", "the copyright holder maintains some semblance of artistic control over the development"),
    ("python", "python software foundation", "the individual or organization licensee accessing and otherwise using (?:this software )?python"),
    ("openssl", "openssl toolkit", "for use in the openssl toolkit"),
    ("ncsa", "ncsa", "university of illinois ncsa open source license"),
    ("curl", "daniel stenberg", "copyright (?:c )?(?:[0-9 ]+)daniel stenberg"),
    ("vim", "vim", "vim is charityware"),
    ("sleepycat", "accompanying software that uses", "complete source code for the db software and any accompanying software that uses the db software"),
    ("json", "good not evil", "the software shall be used for good not evil"),
)

#: What files say to point to their license.
NOTICES = (
    ("gpl-1", "free software foundation", "gnu general public license as published by the free software foundation (?:either )?version 1"),
    ("gpl-2", "free software foundation", "gnu general public license as published by the free software foundation (?:either )?version 2"),
    ("gpl-3", "free software foundation", "gnu general public license as published by the free software foundation (?:either )?version 3"),
    ("lgpl-2.1", "free software foundation", "gnu lesser general public license as published by the free software foundation (?:either )?version 2 1"),
    ("lgpl-3", "free software foundation", "gnu lesser general public license as published by the free software foundation (?:either )?version 3"),
    ("lgpl-2", "free software foundation", "gnu library general public license as published by the free software foundation (?:either )?version 2"),
    ("agpl-3", "free software foundation", "gnu affero general public license as published by the free software foundation (?:either )?version 3"),
    ("gpl", "copy of the gnu", "you should have received a copy of the gnu general public license along with"),
    ("lgpl", "copy of the gnu", "you should have received a copy of the gnu lesser general public license along with"),
    ("agpl", "copy of the gnu", "you should have received a copy of the gnu affero general public license along with"),
    ("apache-2.0", "apache org", "(?:http|https) www apache org licenses license 2 0"),
    ("apache-2.0", "apache", "you may not use this file except in compliance with the license"),
    ("mpl-1.1", "mozilla org", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("mpl-2.0", "mozilla", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cddl", "development and distribution", "subject to the terms of the common development and distribution license"),
    ("bsd", "bsd", "use of this source code is governed by a bsd style license"),
    ("mit", "mit", "use of this source code is governed by an mit style license"),
    ("mit", "opensource org", "(?:http|https) (?:www )?opensource org licenses? mit"),
    ("bsd-3-clause", "opensource org", "(?:http|https) (?:www )?opensource org licenses? bsd 3 clause"),
    ("bsd-2-clause", "opensource org", "(?:http|https) (?:www )?opensource org licenses? bsd 2 clause"),
    ("cc-by", "creativecommons org", "(?:http|https) (?:www )?creativecommons org licenses by (?=[0-9])"),
    ("cc-by-sa", "creativecommons org", "(?:http|https) (?:www )?creativecommons org licenses by sa"),
    ("cc-by-nc", "creativecommons org", "(?:http|https) (?:www )?creativecommons org licenses by nc (?=[0-9])"),
    ("cc-by-nd", "creativecommons org", "(?:http|https) (?:www )?creativecommons org licenses by nd"),
    ("cc-by-nc-sa", "creativecommons org", "(?:http|https) (?:www )?creativecommons org licenses by nc sa"),
    ("cc-by-nc-nd", "creativecommons org", "(?:http|https) (?:www )?creativecommons org licenses by nc nd"),
    ("cc0", "creativecommons org", "(?:http|https) (?:www )?creativecommons org publicdomain zero"),
    ("public-domain", "public domain", "(?:placed|dedicated|released|donated) (?:in|into|to) the public domain"),
    ("public-domain", "public domain", "(?:is|are) (?:hereby )?(?:in|placed in) the public domain"),
    ("proprietary", "without permission", "may not be (?:reproduced|copied|redistributed|distributed)(?: [^ ]+){0,12} without (?:prior |express |the )*(?:written )?permission"),
    ("proprietary", "unauthorized", "unauthorized (?:copying|reproduction|distribution)(?: [^ ]+){0,12} is (?:strictly )?prohibited"),
    ("proprietary", "trade secret", "contains (?:confidential|proprietary)(?: [^ ]+){0,6} trade secrets?"),
)

#: Short names with a version, as in package files; they count wherever they stand.
SHORT_NAMES = (
    ("gpl-1", "gpl", "gpl ?v?1(?: 0)?(?: only| or later)?"),
    ("gpl-2", "gpl", "gpl ?v?2(?: 0)?(?: only| or later)?"),
    ("gpl-3", "gpl", "gpl ?v?3(?: 0)?(?: only| or later)?"),
    ("lgpl-2", "lgpl", "lgpl ?v?2(?: 0)?(?: only| or later)?"),
    ("lgpl-2.1", "lgpl", "lgpl ?v?2 1(?: only| or later)?"),
    ("lgpl-3", "lgpl", "lgpl ?v?3(?: 0)?(?: only| or later)?"),
    ("agpl-3", "agpl", "agpl ?v?3(?: 0)?(?: only| or later)?"),
    ("apache-1.1", "apache", "apache 1 1"),
    ("apache-2.0", "apache", "apache ?v?2(?: 0)?"),
    ("mpl-1.1", "mpl", "mpl ?v?1 1"),
    ("mpl-2.0", "mpl", "mpl ?v?2(?: 0)?"),
    ("epl-1.0", "epl", "epl ?v?1(?: 0)?"),
    ("epl-2.0", "epl", "epl ?v?2(?: 0)?"),
    ("fdl-1.3", "gfdl", "gfdl ?v?1 3"),
    ("ofl-1.1", "ofl", "ofl ?v?1 1"),
    ("bsl-1.0", "bsl", "bsl 1 0"),
)

#: Names that are common words or letters: they count after a grant such as
#: "licensed under", or in an SPDX tag.
BARE_NAMES = (
    ("mit", "mit"), ("isc", "isc"), ("zlib", "zlib"), ("bsd", "bsd"), ("0bsd", "0bsd"), ("x11", "x11"), ("gpl", "gpl"), ("lgpl", "lgpl"), ("agpl", "agpl"),
    ("apache", "apache"), ("python", "psf"), ("ncsa", "ncsa"), ("postgresql", "postgresql"), ("openssl", "openssl"), ("ruby", "ruby"), ("vim", "vim"),
    ("curl", "curl"), ("unlicense", "unlicense"), ("wtfpl", "wtfpl"), ("artistic", "artistic"), ("bsd-2-clause", "bsd 2 clause"), ("bsd-3-clause", "bsd 3 clause"),
)
