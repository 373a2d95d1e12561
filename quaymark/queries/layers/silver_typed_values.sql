SELECT COLUMNS('_(id|date|sales|amount|quantity|price|rate|order|actual|scheduled|flag)$')
FROM {{cleaned_bronze}}
