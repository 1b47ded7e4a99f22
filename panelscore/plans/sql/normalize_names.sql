SELECT name,
    CASE WHEN contains(s, ',') THEN
        regexp_replace(substr(s, instr(s, ',') + 1), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')
        || ' ' ||
        regexp_replace(substr(s, 1, instr(s, ',') - 1), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')
    ELSE s END AS match_name,
    CASE WHEN contains(s, ',') THEN regexp_replace(
        regexp_replace(substr(s, instr(s, ',') + 1), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')
        || ' ' ||
        regexp_replace(substr(s, 1, instr(s, ',') - 1), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'),
        '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')
    ELSE regexp_replace(regexp_replace(s, '[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+', ' ', 'g'),
                        '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS display_name,
    CASE WHEN contains(name, ',') THEN array_to_string(list_reverse(string_split(name, ', ')), ' ') ELSE name END AS reverse_name
FROM (SELECT DISTINCT name,
             regexp_replace(name, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s
      FROM swing_panel WHERE name IS NOT NULL) AS n
