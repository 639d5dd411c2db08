trim(regexp_replace(lower(regexp_replace(
  strip_accents(translate(
    replace(replace(replace({text:$1}, '¼', '14'), '½', '12'), '¾', '34'),
    'ª²³¹º¨¯´¸' || chr(160), 'a231o     '
  )),
  '[^\x00-\x7f]', '', 'g'
)), '[^a-z0-9]+', ' ', 'g'))
