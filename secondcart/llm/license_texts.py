"""Default patterns for the license scan, as ``(label, text)`` pairs."""

# Phrases that identify a license when their words appear consecutively.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# Names and standard notices of common licenses.
TEMPLATES = (
    ("agpl-3", "GNU Affero General Public License version 3"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    (
        "apache-2",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        "License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc0", "CC0 1.0 Universal"),
    ("gpl-2", "GNU General Public License version 2"),
    ("gpl-3", "GNU General Public License version 3"),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
    ),
    (
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
