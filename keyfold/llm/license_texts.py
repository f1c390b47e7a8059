"""Sentences and addresses by which rarer licences, exceptions and data terms are known.

Each entry has the label, a word that every match holds, and the pattern in lower case. A blank
stands for any white space.
"""

TEXTS = [
    ("aal", "assurance", r"attribution assurance license"),
    ("afl", "academic", r"licensed under the academic free license"),
    ("afl-2.1", "academic", r"licensed under the academic free license,? version 2\.1"),
    ("afl-3.0", "academic", r"licensed under the academic free license,? version 3\.0"),
    ("agpl-3.0", "affero", r"gnu affero general public license is a free, copyleft license for software"),
    ("agpl-3.0", "agpl", r"gnu\.org/licenses/agpl-3\.0"),
    ("apache", "apache", r"this product includes software developed (?:by|at) the apache software foundation"),
    ("artistic-1.0", "package", r"the intent of this document is to state the conditions under which a package may be copied"),
    ("artistic-2.0", "package", r"this license establishes the terms under which a given free software package may be copied"),
    ("autoconf-exception", "autoconf", r"as part of a program that contains a configuration script generated by autoconf"),
    ("bison-exception", "bison", r"as a special exception, you may create a larger work that contains part or all of the bison parser skeleton"),
    ("bitstream-vera", "fonts", r"free of charge, to any person obtaining a copy of the fonts accompanying this license"),
    ("blessing", "evil", r"may you do good and not evil"),
    ("blueoak-1.0.0", "oak", r"blue oak model license"),
    ("bsd-2-clause", "opensource", r"opensource\.org/licenses?/bsd-2-clause"),
    ("bsd-3-clause", "opensource", r"opensource\.org/licenses?/bsd-3-clause"),
    ("bsl-1.0", "boost", r"boost\.org/license_1_0\.txt"),
    ("busl-1.1", "non-production", r"create derivative works, redistribute, and make non-production use of the licensed work"),
    ("catosl-1.1", "trusted", r"computer associates trusted open source license"),
    ("cc0-1.0", "deed", r"the person who associated a work with this deed has dedicated the work to the public domain"),
    ("cecill", "cecill", r"governed by the cecill(?: v2(?:\.[01])?)? license under french law"),
    ("cecill-b", "cecill-b", r"governed by the cecill-b license under french law"),
    ("cecill-c", "cecill-c", r"governed by the cecill-c license under french law"),
    ("classpath-exception", "exception", r"as a special exception, the copyright holders of this library give you permission to link this library with independent modules"),
    ("cnri-python", "initiatives", r"this license agreement is between the corporation for national research initiatives"),
    ("commons-clause", "licensor", r"the software is provided to you by the licensor under the license, as defined below, subject to the following condition"),
    ("cpal-1.0", "attribution", r"common public attribution license"),
    ("cpl-1.0", "accompanying", r"the accompanying program is provided under the terms of this common public license"),
    ("cua-opl-1.0", "cua", r"cua office public license"),
    ("cwi", "stichting", r"stichting mathematisch centrum,? amsterdam"),
    ("dl-de-by-2.0", "govdata", r"govdata\.de/dl-de/by-2-0"),
    ("dl-de-zero-2.0", "govdata", r"govdata\.de/dl-de/zero-2-0"),
    ("dsl", "science", r"design science license"),
    ("ecl-2.0", "educational", r"educational community license,? version 2\.0"),
    ("efl-2.0", "eiffel", r"eiffel forum license"),
    ("elastic-2.0", "elastic", r"elastic license 2\.0"),
    ("epl", "accompanying", r"the accompanying program is provided under the terms of this eclipse public license"),
    ("epl-1.0", "eclipse", r"eclipse\.org/legal/epl-v10"),
    ("epl-2.0", "eclipse", r"eclipse\.org/legal/epl-2\.0"),
    ("etalab", "ouverte", r"licence ouverte"),
    ("eudatagrid", "datagrid", r"eu datagrid software license"),
    ("fair", "instrument", r"usage of the works is permitted provided that this instrument is retained with the works"),
    ("fsfap", "royalty", r"copying and distribution of this file, with or without modification, are permitted in any medium without royalty"),
    ("fsful", "unlimited", r"the free software foundation gives unlimited permission to copy and/or distribute it"),
    ("ftl", "freetype", r"portions of this software are copyright .{1,40} the freetype project"),
    ("gcc-exception", "gcc", r"gcc runtime library exception"),
    ("gfdl", "textbook", r"the purpose of this license is to make a manual, textbook, or other functional and useful document"),
    ("gpl", "copyleft", r"gnu\.org/copyleft/gpl"),
    ("gpl-2.0", "gpl-2.0", r"gnu\.org/licenses/(?:old-licenses/)?gpl-2\.0"),
    ("gpl-3.0", "gpl-3.0", r"gnu\.org/licenses/gpl-3\.0"),
    ("gpl-3.0", "copyleft", r"gnu general public license is a free, copyleft license for software"),
    ("ijg", "jpeg", r"this software is based in part on the work of the independent jpeg group"),
    ("info-zip", "info-zip", r"for the purposes of this copyright and license, [\"“]?info-zip[\"”]? is defined as the following set of individuals"),
    ("intel", "intel", r"intel open source license"),
    ("ipl-1.0", "accompanying", r"the accompanying program is provided under the terms of this ibm public license"),
    ("isc", "opensource", r"opensource\.org/licenses?/isc"),
    ("lal", "art", r"(?:free art licen[sc]e|licence art libre)"),
    ("lgpl", "copyleft", r"gnu\.org/copyleft/lesser"),
    ("lgpl-2.1", "lgpl-2.1", r"gnu\.org/licenses/(?:old-licenses/)?lgpl-2\.1"),
    ("lgpl-2.1", "designated", r"this license, the lesser general public license, applies to some specially designated software packages"),
    ("lgpl-3.0", "lgpl-3.0", r"gnu\.org/licenses/lgpl-3\.0"),
    ("lgpl-3.0", "incorporates", r"this version of the gnu lesser general public license incorporates the terms and conditions of version 3"),
    ("libpng", "png", r"the png reference library is supplied [\"“]?as is[\"”]?"),
    ("libtiff", "leffler", r"the names of sam leffler and silicon graphics may not be used in any advertising"),
    ("llama", "llama", r"llama [23](?:\.\d)? community license"),
    ("llvm-exception", "llvm", r"llvm exceptions? to the apache 2\.0 license"),
    ("lpl", "lucent", r"lucent public license"),
    ("lppl", "latex-project", r"latex-project\.org/lppl"),
    ("miros", "disclaimer", r"provided that these terms and disclaimer and all associated copyright notices are retained or reproduced"),
    ("mpl-1.1", "mozilla", r"subject to the mozilla public license version 1\.1"),
    ("mpl-1.1", "mozilla", r"mozilla\.org/mpl/mpl-1\.1"),
    ("mpl-2.0", "mozilla", r"this source code form is subject to the terms of the mozilla public license,? v\.\s*2\.0"),
    ("ms-rl", "reciprocal", r"microsoft reciprocal license"),
    ("mulanpsl-2.0", "mulan", r"mulan (?:psl|permissive software license),? v(?:ersion )?2"),
    ("nasa-1.3", "nasa", r"nasa open source agreement"),
    ("ncsa", "deal", r"to deal with the software without restriction, including without limitation"),
    ("nokia", "nokia", r"nokia open source license"),
    ("nposl-3.0", "non-profit", r"non-profit open software license"),
    ("npl-1.1", "netscape", r"subject to the netscape public license version 1\.1"),
    ("ntp", "hereby", r"this software and its documentation for any purpose with or without fee is hereby granted"),
    ("odbl-1.0", "opendatacommons", r"opendatacommons\.org/licenses/odbl"),
    ("odc-by-1.0", "commons", r"(?:open data commons attribution license|opendatacommons\.org/licenses/by)"),
    ("ofl", "sil", r"scripts\.sil\.org/ofl"),
    ("ogl-uk", "government", r"open government licen[sc]e"),
    ("ogtsl", "suite", r"open group test suite license"),
    ("openrail", "rail", r"(?:creativeml open ?rail|bigscience (?:bloom )?rail|openrail-?m)"),
    ("openssl", "openssl", r"this product includes software developed by the openssl project"),
    ("openssl-exception", "openssl", r"permission to link the code of (?:portions of )?this (?:program|library) with the openssl library"),
    ("opubl-1.0", "publication", r"open publication license"),
    ("osl-3.0", "open", r"licensed under the open software license version 3\.0"),
    ("pddl-1.0", "dedication", r"open data commons public domain dedication (?:and|&) licen[sc]e"),
    ("php", "php", r"this product includes php(?: software)?, freely available from"),
    ("polyform", "polyform", r"polyform [a-z ]{1,30}license 1\.0\.0"),
    ("proprietary", "unauthori", r"unauthori[sz]ed copying of this (?:file|software),? via any medium,? is strictly prohibited"),
    ("psf-2.0", "python", r"this license agreement is between the python software foundation"),
    ("qpl-1.0", "public", r"the q public license version 1\.0"),
    ("rpl", "reciprocal", r"reciprocal public license"),
    ("rpsl-1.0", "realnetworks", r"realnetworks public source license"),
    ("ruby", "verbatim", r"you may make and give away verbatim copies of the source form of the software without restriction"),
    ("simpl-2.0", "simple", r"simple public license"),
    ("sissl", "industry", r"sun industry standards source license"),
    ("sleepycat", "accompanied", r"must be accompanied by information on how to obtain complete source code for the db software"),
    ("spl-1.0", "sun", r"sun public license version 1\.0"),
    ("ssleay", "cryptographic", r"this product includes cryptographic software written by eric young"),
    ("sspl-1.0", "server", r"server side public license"),
    ("tcl", "scriptics", r"copyrighted by the regents of the university of california, sun microsystems, inc\., scriptics corporation"),
    ("unicode-dfs", "unicode", r"free of charge, to any person obtaining a copy of the unicode data files"),
    ("unlicense", "unlicense", r"unlicense\.org"),
    ("upl-1.0", "permissive", r"universal permissive license"),
    ("vim", "vim", r"there are no restrictions on distributing unmodified copies of vim"),
    ("vsl-1.0", "vovida", r"vovida software license"),
    ("w3c", "licensee", r"by obtaining, using and/or copying this work, you \(the licensee\) agree that you have read, understood, and will comply"),
    ("watcom-1.0", "watcom", r"sybase open watcom public license"),
    ("wtfpl", "wtfpl", r"wtfpl\.net"),
    ("wxwindows", "wxwindows", r"wxwindows library licen[sc]e"),
    ("x11", "consortium", r"the name of the x consortium shall not be used in advertising"),
    ("xfree86-1.1", "xfree86", r"this product includes software developed by the xfree86 project"),
    ("ypl-1.1", "yahoo", r"yahoo! public license"),
]
