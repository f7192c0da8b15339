"""Reference texts for license detection. Each entry is a (label, text) pair."""

# License names that assign a label on an exact match anywhere in a document.
PHRASES = (
    ("mit", "MIT License"),
    ("apache", "Apache License"),
    ("gpl", "General Public License"),
)

# Sentences from the standard notices of common licenses, and their usual short forms.
NOTICES = (
    ("agpl", "GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
    ),
    ("apache", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    ("bsd", "SPDX-License-Identifier: BSD"),
    ("cc-by", "CC BY 4.0"),
    ("cc-by", "CC BY 3.0"),
    ("cc-by", "Creative Commons Attribution 4.0"),
    ("cc-by", "Creative Commons Attribution 3.0"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("epl", "Eclipse Public License"),
    ("gfdl", "GNU Free Documentation License"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation",
    ),
    ("gpl", "SPDX-License-Identifier: GPL"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    ("mpl", "Mozilla Public License"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
