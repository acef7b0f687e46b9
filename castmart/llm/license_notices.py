"""Training data and reference notices for the licence classifier."""

# Common one-line notices and the opening words of the official notice, keyed by licence family.
NOTICES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License 2.0",
        "Released under the Apache 2.0 license",
        "Distributed under the terms of the Apache Software License",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements",
    ),
    "MIT": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Distributed under the terms of the MIT license",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    "BSD": (
        "Released under the BSD License",
        "Licensed under the BSD 3-Clause License",
        "Licensed under the BSD 2-Clause License",
        "Use of this source code is governed by a BSD-style license",
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "ISC": (
        "Released under the ISC License",
        "Licensed under the ISC License",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "GPL": (
        "Licensed under the GNU General Public License, version 3",
        "Released under the GNU General Public License, version 2",
        "Licensed under the GNU GPL",
        "Released under the GPL",
        "SPDX-License-Identifier: GPL",
        "You can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 3",
        "Released under the GNU Lesser General Public License, version 2.1",
        "Licensed under the GNU LGPL",
        "SPDX-License-Identifier: LGPL",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3",
        "Licensed under the GNU AGPL",
        "SPDX-License-Identifier: AGPL",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License, version 2.0",
        "SPDX-License-Identifier: MPL",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0",
        "Available under CC BY 3.0",
        "Licensed under a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0",
        "Available under CC BY-SA 3.0",
        "Available under the Creative Commons Attribution-ShareAlike License",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0",
        "Available under CC BY-NC 3.0",
        "Licensed under CC BY-NC-SA 4.0",
        "Licensed under CC BY-NC-ND 4.0",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike License",
        "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives License",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0",
        "Available under CC BY-ND 3.0",
        "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "public-domain": (
        "Dedicated to the public domain",
        "Released under CC0 1.0",
        "Licensed under CC0 1.0",
        "This is free and unencumbered software released into the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced without prior written permission",
    ),
}

# Lines that often share a paragraph with a notice, and do not change its family.
PREAMBLES = (
    "",
    "This work is",
    "This program is free software.",
    "Copyright the authors. All rights reserved.",
)

# Sentences that resemble a notice but belong to none of the families above.
HARD_NEGATIVES = (
    "Licensed under the terms of a separate commercial agreement",
    "Released under a custom license, version 2",
    "Distributed under the terms of the license in the file named below",
    "Licensed under the Eclipse Public License, version 2.0",
    "SPDX-License-Identifier: Zlib",
    "The restaurant is licensed to sell wine to the general public",
    "A driving license is available under the new rules",
    "The prisoner was released under supervision",
    "She studied software at MIT and works for a foundation",
    "Er kam mit dem Zug",
    "The Apache lived in the south-west",
    "All seats are reserved, and all rights of way are public",
    "Version 3.0 was released, and version 4.0 is available free of charge",
    "The gnu is a lesser known antelope",
    "Creative work by the House of Commons was published without permission",
    "This domain is dedicated to international source code",
)

# Words too common to distinguish a notice from other text on their own.
STOP_WORDS = (
    "a all an and any are as be by can for form in into is it may more no of one or part that the "
    "this to use via with without you"
).split()
