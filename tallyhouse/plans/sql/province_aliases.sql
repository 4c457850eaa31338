-- The known spellings of each province.
SELECT unnest(spellings) AS spelling, standard_name
FROM (VALUES ('Chonburi', ['chonburi', 'chon buri', 'ชลบุรี']),
             ('Bangkok', ['bangkok', 'bkk', 'กรุงเทพฯ']),
             ('Rayong', ['rayong', 'ระยอง']),
             ('Chanthaburi', ['chanthaburi', 'chantaburi', 'จันทบุรี']))
     AS provinces(standard_name, spellings)
