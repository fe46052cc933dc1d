"""Wordings that single out a license text or notice which need not name itself.

Each entry has a label, a keyword that all matches hold, and a pattern over lower-case words
without punctuation. Patterns take in the sentence around the keyword, so that a detection
covers it.
"""

from __future__ import annotations

WORDINGS = (
    # Short permissive texts
    ("mit", "to deal in the software without restriction",
     "permission is hereby granted free of charge to any person obtaining a copy of this software"
     "(?: [^ ]+){0,8} to deal in the software without restriction"),
    ("ncsa", "to deal with the software without restriction",
     "permission is hereby granted free of charge to any person obtaining a copy of this software"
     "(?: [^ ]+){0,8} to deal with the software without restriction"),
    ("x11", "in advertising or otherwise to promote the sale",
     "except as contained in this notice the names? of (?:[^ ]+ ){1,20}shall not be used in "
     "advertising or otherwise to promote the sale"),
    ("json", "shall be used for good not evil", "the software shall be used for good not evil"),
    ("isc", "appear in all copies",
     "permission to use copy modify and(?: or)? distribute this software for any purpose with or "
     "without fee is hereby granted provided that the above copyright notice and this permission "
     "notice appear in all copies"),
    ("0bsd", "without fee is hereby granted the software is provided as is",
     "permission to use copy modify and or distribute this software for any purpose with or without "
     "fee is hereby granted the software is provided as is"),
    ("hpnd", "for any purpose and without fee is hereby granted",
     "permission to use copy modify(?: and)? distribute(?: and sell)? this software and its "
     "documentation for any purpose and without fee is hereby granted"),
    ("hpnd", "for any purpose is hereby granted without fee",
     "permission to use copy modify(?: and)? distribute(?: and sell)? this software and its "
     "documentation for any purpose is hereby granted without fee"),
    ("postgresql", "without fee and without a written agreement",
     "permission to use copy modify and distribute this software and its documentation for any "
     "purpose without fee and without a written agreement is hereby granted"),
    ("w3c", "for any purpose and without fee or royalty is hereby granted",
     "permission to(?: use)? copy modify and distribute this (?:work|software and its documentation)"
     " with or without modification for any purpose and without fee or royalty is hereby granted"),
    ("unicode", "copy of the unicode data files",
     "to any person obtaining a copy of the unicode data files and any associated documentation"),
    ("boost-1.0", "accompanying documentation covered by this license",
     "to any person or organization obtaining a copy of the software and accompanying documentation "
     "covered by this license"),
    ("zlib", "altered source versions must be plainly marked as such",
     "altered source versions must be plainly marked as such(?: and must not be misrepresented as "
     "being the original software)?"),
    ("zlib", "be held liable for any damages arising from the use of this software",
     "in no event will the authors? be held liable for any damages arising from the use of this "
     "software"),
    ("libpng", "the origin of this source code must not be misrepresented",
     "the origin of this source code must not be misrepresented"),
    ("unlicense", "this is free and unencumbered software",
     "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "changing it is allowed as long as the name is changed",
     "everyone is permitted to copy and distribute verbatim or modified copies of this license "
     "document and changing it is allowed as long as the name is changed"),
    ("beerware", "buy me a beer in return",
     "if we meet some ?day and you think this stuff is worth it you can buy me a beer in return"),
    ("blueoak-1.0", "otherwise infringe that contributor s copyright",
     "each contributor licenses you to do everything with this software that would otherwise "
     "infringe that contributor s copyright in it"),
    # The family of redistribution texts
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "to endorse or promote products derived from this software",
     "neither the names? of (?:[^ ]+ ){1,25}may be used to endorse or promote products derived from "
     "this software"),
    ("bsd-4-clause", "all advertising materials mentioning features",
     "all advertising materials mentioning features or use of this software must display the "
     "following acknowledge?ment"),
    ("bsd-3-clause-clear", "patent rights are granted by this license",
     "no express or implied licenses to any party s patent rights are granted by this license"),
    ("openssl", "developed by the openssl project",
     "this product includes software developed by the openssl project"),
    ("openssl", "cryptographic software written by eric young",
     "this product includes cryptographic software written by eric young"),
    ("apache-1.1", "developed by the apache software foundation",
     "this product includes software developed by the apache software foundation"),
    ("php", "this product includes php software", "this product includes php software"),
    ("sleepycat", "information on how to obtain complete source code",
     "redistributions in any form must be accompanied by information on how to obtain complete "
     "source code"),
    # Longer permissive texts
    ("apache-2.0", "except in compliance with the license",
     "you may not use this file except in compliance with the license"),
    ("apache-2.0", "no charge royalty free irrevocable",
     "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty "
     "free irrevocable (?:copyright|except as stated in this section patent) license"),
    ("llvm-exception", "portions of this software are embedded into an object form",
     "as an exception if as a result of your compiling your source code portions of this software "
     "are embedded into an object form"),
    ("mulanpsl-2.0", "royalty free non exclusive irrevocable copyright license to reproduce use",
     "each contributor hereby grants to you a perpetual worldwide royalty free non exclusive "
     "irrevocable copyright license to reproduce use modify or distribute its contribution"),
    ("ms-pl", "patents that you claim are infringed by the software",
     "if you bring a patent claim against any contributor over patents that you claim are infringed "
     "by the software"),
    ("python", "psf hereby grants licensee",
     "psf hereby grants licensee a nonexclusive royalty free world wide license"),
    ("artistic-1.0", "some semblance of artistic control",
     "the copyright holder maintains some semblance of artistic control"),
    ("artistic-2.0", "copies of the source form of the standard version",
     "you may distribute verbatim copies of the source form of the standard version"),
    ("perl", "under the same terms as perl itself", "under the same terms as perl itself"),
    ("ruby", "provided that you do at least one of the following",
     "you may modify your copy of the software in any way provided that you do at least one of the "
     "following"),
    ("vim", "distributing unmodified copies of vim",
     "there are no restrictions on distributing unmodified copies of vim"),
    ("ftl", "distribute and sublicense the freetype project",
     "create derivative works of distribute and sublicense the freetype project"),
    ("ofl-1.1", "nor any of its individual components",
     "neither the font software nor any of its individual components in original or modified "
     "versions may be sold by itself"),
    # Copyleft notices and texts
    ("gpl-2.0", "general public license as published by the free software foundation either version 2",
     "under the terms of the gnu general public license as published by the free software foundation "
     "either version 2(?: of the license or at your option any later version)?"),
    ("gpl-3.0", "general public license as published by the free software foundation either version 3",
     "under the terms of the gnu general public license as published by the free software foundation "
     "either version 3(?: of the license or at your option any later version)?"),
    ("lgpl-2.1", "either version 2 1 of the license",
     "under the terms of the gnu lesser general public license as published by the free software "
     "foundation either version 2 1 of the license(?: or at your option any later version)?"),
    ("agpl-3.0", "affero general public license as published by",
     "under the terms of the gnu affero general public license as published by the free software "
     "foundation either version 3(?: of the license or at your option any later version)?"),
    ("gpl-2.0", "is derived from the program or any part thereof",
     "that in whole or in part contains or is derived from the program or any part thereof to be "
     "licensed as a whole at no charge"),
    ("gpl-3.0", "legal power to forbid circumvention",
     "when you convey a covered work you waive any legal power to forbid circumvention of "
     "technological measures"),
    ("lgpl-2.1", "contains no derivative of any portion of the library",
     "a program that contains no derivative of any portion of the library but is designed to work "
     "with the library"),
    ("agpl-3.0", "interacting with it remotely through a computer network",
     "your modified version must prominently offer all users interacting with it remotely through a "
     "computer network"),
    ("gfdl", "modify this document under the terms of",
     "permission is granted to copy distribute and or modify this document under the terms of the "
     "gnu free documentation license"),
    ("mpl-2.0", "if a copy of the mpl was not distributed with this file",
     "if a copy of the mpl was not distributed with this file you can obtain one"),
    ("mpl-1.1", "language governing rights and limitations under the license",
     "see the license for the specific language governing rights and limitations under the license"),
    ("epl", "the accompanying materials are made available under",
     "this program and the accompanying materials are made available under the terms of"),
    ("epl", "constitutes recipient s acceptance of this agreement",
     "any use reproduction or distribution of the program constitutes recipient s acceptance of this "
     "agreement"),
    ("cddl", "include this cddl header", "include this cddl header in each file"),
    ("ms-rl", "source code to that file along with a copy of this license",
     "you must provide recipients the source code to that file along with a copy of this license"),
    ("cecill", "governed by the cecill",
     "this software is governed by the cecill(?: [^ ]+)? license under french law"),
    ("osl-3.0", "sublicensable license for the duration of the copyright",
     "licensor grants you a worldwide royalty free non exclusive sublicensable license for the "
     "duration of the copyright"),
    ("eupl", "for the duration of copyright vested in the original work",
     "licen[sc]e to do the following for the duration of copyright vested in the original work"),
    # Works other than software
    ("cc0-1.0", "irrevocably and unconditionally waives",
     "affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("cc-4.0", "to exercise the licensed rights in the licensed material",
     "the licensor hereby grants you a worldwide royalty free non sublicensable non exclusive "
     "irrevocable license to exercise the licensed rights in the licensed material"),
    ("cc-by-sa-4.0", "with the same license elements",
     "the adapter s license you apply must be a creative commons license with the same license "
     "elements"),
    ("cc", "provided under the terms of this creative commons public license",
     "the work as defined below is provided under the terms of this creative commons public license"),
    ("odbl-1.0", "any derivative database that you publicly use",
     "any derivative database that you publicly use must be only under the terms of"),
    # Restricted use
    ("sspl-1.0", "make the service source code available",
     "available to third parties as a service you must make the service source code available"),
    ("elastic-2.0", "to third parties as a hosted or managed service",
     "you may not provide the software to third parties as a hosted or managed service"),
    ("busl-1.1", "make non production use of the licensed work",
     "create derivative works redistribute and make non production use of the licensed work"),
    ("proprietary", "via any medium is strictly prohibited",
     "unauthori[sz]ed copying of this file via any medium is strictly prohibited"),
    ("proprietary", "proprietary and confidential", "proprietary and confidential"),
    ("non-commercial", "commercial use only", "for(?: personal)? non ?commercial use only"),
)
